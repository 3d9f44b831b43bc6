"""Jobs that traverse links between documents, subscriptions and customers."""

from lapsewatch.links.customers import (
    linked_customer_clusters,
    misspelled_legal_names,
    nearest_routed_customer,
)
from lapsewatch.links.trees import (
    document_roots,
    expiring_contract_trees,
    subscription_effective_ends,
)

__all__ = [
    "document_roots",
    "expiring_contract_trees",
    "linked_customer_clusters",
    "misspelled_legal_names",
    "nearest_routed_customer",
    "subscription_effective_ends",
]
