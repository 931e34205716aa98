"""Small synthetic tables covering edge cases: nulls, NaN, ties, duplicates and malformed records."""

import math
from datetime import datetime

from datalathe.sources.tables import COVER_FEATURES


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def make_numbered_rows(id_column: str, value_column: str, values: list) -> list[dict]:
    return [
        {id_column: 3 * index, value_column: value}
        for index, value in enumerate(values, 1)
    ]


def make_postal_line(postal_code: str, town: str, lat: str, lon: str) -> bytes:
    return f"{postal_code:<22}{town:<115}{lat:>11}{lon:>13}".ljust(217, "7").encode(
        "latin-1"
    )


def make_connection_features(
    protocol: str, flag: str, bytes_sent: str, count: int = 38, separator: str = ","
) -> str:
    return (
        "["
        + separator.join([protocol, flag, "0", bytes_sent, *["1.50"] * (count - 2)])
        + "]"
    )


def make_word_vector(*leading_values: float) -> list[float]:
    return [*leading_values, *[0.0] * (300 - len(leading_values))]


def at(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2023, 2, day, hour, minute)


EDGE_CASE_TABLES = {
    "documents": [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(
            [None, "", "?!", "Été été ete", "a_1 b", "a_1 b", "b ｚ 𐐨 z", "b " * 5000]
        )
    ],
    "property_tax": rows(
        "folio_id legal_type property_postal_code current_land_value current_improvement_value year_built floor_area "
        "conveyance_price street_name",
        (1, "STRATA", "V6A 0A1", 100, 200, 1990, 50.0, 300, "É"),
        (1, "STRATA", "V6A 0A1", 100, 200, 1990, 50.0, 300, "É"),
        (2, "STRATA ", "V6A0A1", 250, 50, 2000, math.nan, 700, "Z"),
        (3, "", " V6A 0A2", 5, None, 0, 70.5, 900, "😀"),
        (4, None, "V6A 0A3", 9_000_000, 0, 2010, 20.0, 100, "z"),
        (5, "LAND", "v6a 0a1", -4, 1, None, None, 5, ""),
        (6, "LAND", "V6A 0A2", 700, 0, 1995, 70.5, None, None),
        (7, "LAND", None, None, None, 1800, 10.0, 8, "Z"),
        (8, "OTHER", "X0X 0X0", 10, 10, 2021, 11.0, 9, "a"),
    ),
    "postal_lines": make_numbered_rows(
        "line_no",
        "record_bytes",
        [
            make_postal_line("V6A0A1", "", "48.1", "-131.0"),
            make_postal_line("V6A0A1", "Port Averly", "48.3", "n/a"),
            make_postal_line("V6A0A1", "Sainte-Émile", "NaN", "-131.5"),
            make_postal_line("V6A0A2", "Port Averly", "4.843e1", "-130.13") + b"\r",
            make_postal_line("V6A0A3", "Port Averly", "48d", "-130.9"),
            make_postal_line("X0X0X0", "Far North", "60", "-120"),
            make_postal_line("", "Nowhere", "1", "1"),
            b"V6A",
            b" ",
            b"",
        ],
    ),
    "search_log": make_numbered_rows(
        "line_no",
        "json_line",
        [
            '{"is_instructor":true,"search_ui":"A","search_count":0}',
            '{"is_instructor":true,"search_ui":"A","search_count":0}',
            ' {"search_count" : 3, "search_ui" : "\\u0042", "is_instructor" : false, "x" : {"search_count" : 9}} ',
            '{"is_instructor":false,"search_ui":"A","search_count":"3"}',
            '{"is_instructor":false,"search_ui":"A","search_count":3.0}',
            '{"is_instructor":"true","search_ui":"B","search_count":-1}',
            '{"is_instructor":null,"search_ui":"A","search_count":3}',
            '{"is_instructor":true,"search_ui":"b","search_count":1}',
            '{"is_instructor":true,"search_ui":"B","search_count":1',
            '{"is_instructor":true,"search_ui":"B","search_count":1}{"uid":2}',
            '{"is_instructor":true,"search_ui":"B","search_count":1},{"uid":2}',
            '[{"is_instructor":true,"search_ui":"B","search_count":1}]',
            "{'is_instructor':true,'search_ui':'B','search_count':1}",
            "",
        ],
    ),
    "study_subjects": rows(
        "person_id treat age educ black hispan married nodegree re74 re75 re78 sex credit_good height weight",
        (9, 1, 30, 12, 0, 0, 1, 0, 0.0, 0.0, 900.0, "female", 1, 170.0, 60.0),
        (2, 1, 30, 12, 0, 0, 1, 0, -0.0, 0.0, 500.0, "male", 0, 170.0, 600.0),
        (3, 0, 30, 12, 0, 0, 1, 0, 0.0, 0.0, 100.0, "Female", 1, math.nan, 70.0),
        (4, 0, 30, 12, 0, 0, 1, 0, 600.0, 800.0, 50.0, None, 0, 180.0, 80.0),
        (5, 0, 20, 12, 1, 0, 0, 1, 5000.0, 0.0, 10.0, "female", 2, 160.0, None),
        (6, 0, None, 12, 0, 0, 0, 0, 0.0, 0.0, 1.0, "male", 1, 1700.0, 65.0),
        (7, 1, 24, 12, 0, 0, 1, 0, 0.0, 0.0, 70.0, "male", None, 150.0, 50.0),
        (1, 1, 27, 12, 0, 0, 1, 0, 0.0, 0.0, math.nan, "male", 0, 155.0, 55.0),
        (11, 0, 27, 12, 0, 0, 1, 0, 0.0, 0.0, 3.0, "female", 0, 165.0, 50.0),
        (15, 2, 22, 12, 0, 0, 1, 0, 0.0, 0.0, 3.0, "female", 1, 166.0, 51.0),
    ),
    "product_listings": rows(
        "listing_id shop title manufacturer description category price rating review_count true_product",
        (1, "a", "Ça Va_2 ®Editor", "Acme", "good", "x", 10.0, 4.0, 5, 1),
        (2, "b", " ça va_2 ®editor ", None, None, "x", 20.0, math.nan, None, 1),
        (
            3,
            "b",
            "ÇA VA_2 ®EDITOR",
            "acme, inc.",
            "good, GOOD one",
            "x",
            0.0,
            3.0,
            0,
            None,
        ),
        (4, "b", "ca va 2 editor", "acme", "", "X", math.nan, None, 7, None),
        (5, "a", None, "acme", None, None, 5.0, 1.0, 7, 2),
        (6, "b", "", "ACME labs", None, "x", math.inf, 2.0, 0, 2),
        (7, "a", "!!!", None, None, "x", None, None, 5, 3),
        (8, "b", "!!!", "", None, "y", -1.0, None, 1, 3),
        (9, "c", "日本語版 😀", "acme", None, "y", 1.0, 5.0, 1, 2),
        (10, "a", "acme acme", None, None, "y", 2.0, 5.0, 1, 2),
    ),
    "connection_log": rows(
        "conn_id ts server_name features",
        (5, at(1, 23, 59), "s", make_connection_features("tcp", "SF", "10")),
        (5, at(1, 23, 59), "s", make_connection_features("tcp", "SF", "10")),
        (
            4,
            at(2, 0, 0),
            "s",
            make_connection_features("TCP", "", "1e2", separator=", "),
        ),
        (6, at(2, 0, 5), None, make_connection_features("udp", "SF", "-.5")),
        (7, at(1, 12, 0), "t", make_connection_features("tcp", "REJ", "7")[:-1]),
        (1, at(2, 0, 1), "s", make_connection_features("icmp", "SF", "?")),
        (2, at(2, 0, 1), "s", make_connection_features("icmp", "SF", "NaN")),
        (3, at(2, 0, 1), "s", make_connection_features("icmp", "SF", "1e999")),
        (8, at(2, 0, 1), "s", make_connection_features("icmp", "SF", "1", count=37)),
        (9, at(2, 0, 1), "s", make_connection_features("icmp", "SF", "1", count=39)),
        (10, at(2, 0, 1), "s", None),
    ),
    "network_edges": rows(
        "src dst network",
        *((0, leaf, "power") for leaf in range(1, 12)),
        *((leaf, 20, "power") for leaf in [*range(21, 31), 21, 20]),
        (2, 1, "friends"),
        (1, 2, "friends"),
        (-7, 9, "friends"),
        (5, 5, "friends"),
        (3, 3, "loops"),
    ),
    "order_products": rows(
        "order_product_id order_id user_id order_time product_name aisle_id department reordered",
        (1, 1, 1, at(3, 8, 30), "b", 10, "x", 1),
        (1, 1, 1, at(3, 8, 30), "b", 10, "x", 1),
        (2, 1, 1, at(2, 23, 59), "B", 9, None, None),
        (3, 2, 1, at(9, 8, 10), None, None, None, None),
        (4, 2, 2, at(9, 8, 11), "b", 9, "y", 0),
        (5, 2, 2, at(9, 8, 12), "b", 10, "y", 1),
        (6, 3, None, at(9), "a", 1, "z", 1),
        (7, 4, 3, at(9), None, None, None, None),
    ),
    "customer": rows("c_custkey", (1,), (2,), (3,)),
    "orders": rows(
        "o_orderkey o_custkey o_orderdate",
        (1, 1, at(9)),
        (2, 1, at(4)),
        (3, 2, None),
        (4, 99, at(1)),
        (5, None, at(1)),
    ),
    "lineitem": rows(
        "l_orderkey l_partkey",
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 77),
        (3, None),
        (3, 3),
        (4, 1),
        (88, 1),
    ),
    "part": rows("p_partkey p_brand", (1, "b"), (2, "B"), (3, None), (4, "c")),
    "forest_cover": [
        {
            "cell_id": cell,
            **dict.fromkeys(COVER_FEATURES, 1),
            "elevation": cell * cell % 11 - 3,
            "cover_type": cell % 2,
        }
        for cell in range(1, 13)
    ],
    "review_phrases": rows(
        "phrase_id split_name phrase sentiment",
        (1, "train", "Good, GOOD gööd\tbad 😀😀 don't", 1),
        (2, "dev", "king man woman", 0),
        (3, "dev", None, 1),
        (4, "test", "   ", None),
        (
            5,
            "train",
            "映画 ǅx ______ 12345678 ABCDEFghijklm x² The " + "good " * 300,
            0,
        ),
    ),
    "vocabulary": rows(
        "word token_id embedding valence is_stop entity_type",
        ("king", 4, make_word_vector(1, 1), 0.1, False, "PERSON"),
        ("man", 5, make_word_vector(1), 0.2, False, None),
        ("woman", 6, make_word_vector(0, 0, 1), -0.3, False, None),
        ("queen", 7, make_word_vector(0, 1, 1), None, False, None),
        ("good", 8, make_word_vector(0, 1, 1), 2.0, False, None),
        ("bad", 9, make_word_vector(), math.nan, False, None),
        ("uncle", 10, [1.0, 2.0], None, False, None),
        ("the", 11, make_word_vector(math.nan), None, True, None),
        ("t", 12, None, -4.0, True, None),
        ("hole", 13, make_word_vector(1, None), None, False, None),
    ),
}
