import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from lapsewatch.sinks.csv_files import read_csv, write_csv
from lapsewatch.sinks.folders import Folder, OwnedFolder
from lapsewatch.sinks.keyed import KeyedTable, build_range_filter
from lapsewatch.sinks.scratch import materialized, scratch_scope, get_checkpoint_folder
from lapsewatch.sinks.versions import PUBLISHED, SUPERSEDED, VersionStore, stale_folders
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, parse_ts, make_df, collect_tuples


def test_failed_draft_is_deleted_and_previous_version_stays_current(spark, tmp_path):
    store = VersionStore(Folder(spark, tmp_path))
    store.publish(spark.range(1))
    with pytest.raises(KeyboardInterrupt), store.draft() as folder:
        spark.range(5).write.mode("append").parquet(folder.path)
        raise KeyboardInterrupt
    assert collect_tuples(store.current().read()) == [(0,)]
    assert len(list(tmp_path.iterdir())) == 1


def test_versions_from_other_runs_are_superseded_and_listed_as_stale_but_not_deleted(
    spark, tmp_path
):
    store = VersionStore(Folder(spark, tmp_path / "table"))
    published_path, aborted_path = (
        f"{store.root.path}/v{number:010d}-full-0a" for number in (0, 1)
    )
    spark.range(1).write.parquet(published_path)
    Path(published_path, PUBLISHED).touch()
    spark.range(5).write.parquet(aborted_path)

    assert store.current().read().count() == 1
    assert store.stale() == []
    store.publish(spark.range(2))
    assert store.current().read().count() == 2
    assert list(stale_folders(Folder(spark, tmp_path))) == [
        published_path,
        aborted_path,
    ]
    assert Path(published_path, SUPERSEDED).exists() and Path(aborted_path).exists()
    assert len(list(store.published())) == 1


def test_version_from_same_application_is_deleted_when_superseded(spark, tmp_path):
    for row_count in (1, 2):
        VersionStore(Folder(spark, tmp_path)).publish(spark.range(row_count))
    (version_path,) = tmp_path.iterdir()
    assert spark.read.parquet(str(version_path)).count() == 2


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(FileExistsError):
        OwnedFolder(Folder(spark, tmp_path), "theirs")


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    rng = random.Random(0)
    schema = "id long, value int"
    expected = dict.fromkeys(range(8), -1)
    table = KeyedTable(Folder(spark, tmp_path), ["id"], fold=2)
    table.start_from(make_df(spark, expected.items(), schema))
    for step in range(5):
        deleted_keys = rng.sample(range(12), 3)
        upserts = dict.fromkeys(rng.sample(range(12), 4), step)
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        table.change(
            make_df(spark, upserts.items(), schema),
            make_df(spark, zip(deleted_keys), "id long"),
        )
        assert_same_rows(table.read(), expected.items())
    assert [version.number for version in table.versions.live()] == [0, 4, 5]
    expected_filtered = [row for row in expected.items() if row[0] < 5]
    assert_same_rows(table.read(lambda df: df.filter("id < 5")), expected_filtered)


def test_range_filter_matches_all_non_null_keys_and_excludes_out_of_range_values(spark):
    keys = [-(2**63), 2**63 - 1, None, *range(0, 3000, 3), 10**6]
    candidates_df = make_df(spark, zip([*keys, -1, 5000, 10**6 + 1]), "id long")
    range_filter = build_range_filter(make_df(spark, zip(keys), "id long"), "id")
    assert_same_rows(
        candidates_df.filter(range_filter), [(key,) for key in keys if key is not None]
    )


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    # Synthetic strings chosen to stress CSV quoting and parsing.
    texts = [
        *EDGE_CASE_TEXTS,
        "\0",
        "a\0b",
        "\r",
        ",",
        '",',
        '"\n"',
        "\\",
        "\\N",
        " ",
        "x" * 70_000,
    ]
    rows = [(text, parse_ts("2024-03-10 02:30:00.000001"), text) for text in texts]
    input_df = make_df(spark, rows, "first string, moment timestamp_ntz, last string")
    headers = ["Юр.лицо", "Дата окончания", "E-mail"]
    folder = Folder(spark, tmp_path)
    write_csv(input_df, headers, folder)
    result_df = read_csv(folder, input_df.schema, headers)
    empty_as_null = ([value or None for value in row] for row in rows)
    assert_same_rows(
        result_df, [(line_no, *row) for line_no, row in enumerate(empty_as_null, 1)]
    )
    with pytest.raises(Exception, match="header"):
        read_csv(folder, input_df.schema, headers[::-1]).collect()


def test_scratch_tables_use_checkpoint_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        data_file = Path(urlparse(materialized(spark.range(3)).inputFiles()[0]).path)
        assert data_file.exists() and data_file.is_relative_to(
            urlparse(get_checkpoint_folder(spark).path).path
        )
    assert not data_file.parent.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
