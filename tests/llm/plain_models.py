"""Plain Python reference implementation of both Kneser-Ney models, covering every bigram."""

from collections import defaultdict

import numpy as np
import pyarrow as pa

from lapsewatch.llm.kneser_ney import (
    DISCOUNT,
    FORM_BITS,
    SIGNIFICANCE_THRESHOLD,
    STEM_BITS,
    MIN_CLASS_RATIO,
    WORD_BITS,
    WORD_MASK,
    extract_bigrams,
)


def far_apart(pair):
    return max(pair) >= MIN_CLASS_RATIO * min(pair)


class ContextStats:
    """Next-token distribution for one context. Counts, totals and probabilities are per-class pairs."""

    def __init__(self, ngram_counts, totals, lower_order, may_differ=lambda pair: True):
        self.below = lower_order
        self.kept = {}
        self.own = set()
        self.freed = 1.0
        totals = np.array(totals, float)
        for key, counts in ngram_counts.items():
            counts, pooled_count = np.array(counts, float), sum(counts)
            rates = pooled_count * lower_order(key) / (totals @ lower_order(key))
            ratios = np.maximum(counts, 1e-9) / np.maximum(rates * totals, 1e-9)
            is_significant = 2 * counts @ np.log(
                ratios
            ) >= SIGNIFICANCE_THRESHOLD and far_apart(ratios)
            if is_significant and may_differ(lower_order(key)):
                rates = counts / np.maximum(totals, 1e-9)
                self.own.add(key)
            self.kept[key] = rates * (1 - DISCOUNT / pooled_count)
            self.freed -= (pooled_count - DISCOUNT) / totals.sum()
        self.mass = self.freed + sum(self.kept.values())

    def __call__(self, key):
        return (self.kept.get(key, 0) + self.freed * self.below(key)) / self.mass


class ReferenceModels:
    """Models built from (n-gram counts, totals) for each order; bigrams have one pair per context."""

    def __init__(self, stems, words, bigrams):
        self.stems = ContextStats(*stems, lambda stem: np.full(2, 2.0**-STEM_BITS))
        self.words = ContextStats(
            *words, lambda word: self.stems(word >> FORM_BITS) / 2**FORM_BITS
        )
        self.after = {
            key: ContextStats(*stats, self.words, far_apart)
            for key, stats in bigrams.items()
        }

    @classmethod
    def fitted(cls, texts, labels):
        def make_counter():
            return defaultdict(lambda: np.zeros(2))

        stems = make_counter()
        words = make_counter()
        bigram_counts = defaultdict(make_counter)
        for bigram, text_index in zip(
            *(array.tolist() for array in extract_bigrams(pa.array(texts)))
        ):
            bigram_counts[bigram >> WORD_BITS][bigram & WORD_MASK][
                labels[text_index]
            ] += 1
        for next_word_counts in bigram_counts.values():
            for word, counts in next_word_counts.items():
                toxic_share = (
                    (2000 * counts[1] + counts.sum()) // (2 * counts.sum()) / 1000
                )
                words[word] += 1 - toxic_share, toxic_share
                stems[word >> FORM_BITS] += 1 - toxic_share, toxic_share
        bigrams = {
            context: (
                {w: n for w, n in next_word_counts.items() if n.sum() > 1},
                sum(next_word_counts.values()),
            )
            for context, next_word_counts in bigram_counts.items()
        }
        return cls((stems, sum(stems.values())), (words, sum(words.values())), bigrams)

    def probabilities(self, context, word):
        return self.after.get(context, self.words)(word)

    def margin(self, text):
        bigrams = extract_bigrams(pa.array([text]))[0].tolist()
        log_probs = [
            np.log(self.probabilities(bigram >> WORD_BITS, bigram & WORD_MASK))
            for bigram in bigrams
        ]
        non_toxic_log_prob, toxic_log_prob = np.mean(log_probs, axis=0)
        return toxic_log_prob - non_toxic_log_prob
