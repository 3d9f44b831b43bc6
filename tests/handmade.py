"""A billing dataset small enough to verify by hand. All names and addresses are fictional."""

NOW = "2024-01-01 09:00:00"
DUE_TS = "2024-04-30 00:00:00"
LATER_TS = "2024-12-31 00:00:00"
END_CODE = "END_DATE_OF_CONTRACT"
END_TYPE = 4849932501

HANDMADE_TABLES = {
    "customers": [(1, "Alpha", "ACC-1"), (2, "Beta", "ACC-2"), (3, "Gamma", "ACC-3")],
    "billing_docs": [
        (10, None, "C10", "L10", 1, "2024-04-29 23:59:59"),
        (11, None, "C11", None, 1, "2024-04-30 23:59:58"),
        (12, None, "C12", "L12", 1, "2024-04-30 23:59:59"),
        (13, None, "C13", "L13", 2, DUE_TS),
        (14, None, "C14", "L14", 1, "2023-12-01 00:00:00"),
        (20, 14, "A20", None, 1, DUE_TS),
        (21, 20, "A21", None, 1, DUE_TS),
        (22, 12, "A22", "L22", 1, "2023-06-01 00:00:00"),
    ],
    "doc_parties": [(10, 1), (10, 1), (11, 3), (12, 2), (13, 1), (14, 2), (14, 99)],
    "doc_attrs": [
        (12, "END_DATE_OF_CONTRACT", "2024-04-30 12:00:00"),
        (10, "OTHER", "2024-04-30 12:00:00"),
    ],
    "subscriptions": [
        (6, 1, 100, 10, None, "Router", "Internet", None, None),
        (7, 2, 101, 11, None, "Switch", "VPN", None, DUE_TS),
        (8, 2, 101, 11, 7, "Switch", "Addon", None, DUE_TS),
        (9, 3, None, None, None, None, "Orphan", None, DUE_TS),
    ],
    "devices": [(100, "Router"), (101, "Switch"), (102, "Modem")],
    "device_owners": [(100, 1), (101, 2), (102, 3)],
    "device_addresses": [
        (100, 1, "Y", DUE_TS),
        (100, 1, "Y", LATER_TS),
        (101, 1, "Y", DUE_TS),
        (101, 1, "Y", LATER_TS),
        (102, 1, "Y", DUE_TS),
        (102, 1, "Y", "2024-01-01 09:00:00"),
        (102, 1, "N", DUE_TS),
        (102, 2, "Y", DUE_TS),
    ],
    "device_attrs": [
        (100, 4849932501, DUE_TS, "set"),
        (101, 4849932601, DUE_TS, None),
        (102, 4849932601, "2024-04-29 23:59:59", "set"),
        (102, 1, DUE_TS, "set"),
    ],
    # Group 903 is spelled with Latin letters.
    "manager_groups": [
        (901, "АО_North", "z@example.org"),
        (902, "КМ-South", "a@example.org"),
        (903, "AO_Latin", "l@example.org"),
        (904, "УРП", "u@example.org"),
    ],
    "group_members": [(1, 901), (1, 902), (2, 902), (3, 903), (3, 904)],
}


def make_subscription(
    subscription_id,
    end,
    begin=None,
    customer=1,
    device=None,
    doc=None,
    parent=None,
    service="Net",
):
    return subscription_id, customer, device, doc, parent, None, service, begin, end


def change(change_id, change_type, row, made="2024-01-02", received=None):
    return change_id, change_type, made, received or made, *row


def make_document(doc_id, parent=None, state=1, end=None):
    return doc_id, parent, f"D{doc_id}", None, state, end
