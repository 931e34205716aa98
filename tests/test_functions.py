import hashlib
import math

import pytest
from pyspark.sql.functions import lit

from datalathe.functions.hashing import in_hash_sample
from datalathe.functions.html import parse_html
from datalathe.functions.images import (
    denormalize_channels,
    bytes_to_intensities,
    intersection_over_union,
    normalize_channels,
)
from datalathe.functions.numeric import (
    equal_width_bin,
    log_loss,
    normal_cdf,
    parse_decimal,
)
from datalathe.functions.text import (
    earliest_year,
    edit_similarity,
    token_shape,
    word_set,
)


@pytest.fixture
def apply(table):
    """Return a helper that evaluates an expression over column ``x`` for each input value."""
    return lambda expr, data_type, inputs: [
        row[0] for row in table(zip(inputs), f"x {data_type}").select(expr).collect()
    ]


def test_parse_decimal_accepts_only_finite_decimals(apply):
    texts = [
        "1",
        "-.5",
        "+2.",
        "1e3",
        "1d",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
        "",
        "1\n",
        None,
    ]
    assert (
        apply(parse_decimal("x"), "STRING", texts)
        == [1.0, -0.5, 2.0, 1000.0] + [None] * 8
    )


def test_equal_width_bins_include_upper_bound(apply):
    assert apply(
        equal_width_bin("x", 0, 10, 5), "DOUBLE", [0.0, 2.0, 2.1, 10.0, None]
    ) == [1, 1, 2, 5, None]
    assert apply(equal_width_bin("x", 3, 3, 5), "DOUBLE", [3.0]) == [1]


def test_normal_cdf_matches_erf_reference(apply):
    z_scores = [-40.0, -8.0, -1.96, 0.0, 0.3, 5.0, 40.0]
    expected = [(1 + math.erf(z / math.sqrt(2))) / 2 for z in z_scores]
    assert apply(normal_cdf("x"), "DOUBLE", z_scores) == pytest.approx(
        expected, abs=1e-14
    )


def test_log_loss_clips_zero_probability(apply):
    assert apply(log_loss(lit(1), "x"), "DOUBLE", [0.5, 0.0]) == pytest.approx(
        [math.log(2), -math.log(1e-15)]
    )


def test_hash_sample_uses_md5_of_key(apply):
    expected = [
        hashlib.md5(str(key).encode()).hexdigest() < "b333" for key in range(-5, 200)
    ]
    assert apply(in_hash_sample("x", 0.7), "BIGINT", range(-5, 200)) == expected


def test_word_set_is_unicode_aware(apply):
    assert apply(word_set("x"), "STRING", ["Ça va, ÇA_1 日本!", "", None]) == [
        ["va", "ça", "ça_1", "日本"],
        [],
        [],
    ]


def test_token_shapes(apply):
    assert apply(token_shape("x"), "STRING", ["Apple", "U.K.", "1234567", "映画"]) == [
        "Xxxxx",
        "X.X.",
        "dddd",
        "xx",
    ]


def test_edit_similarity_counts_code_points(apply):
    assert apply(edit_similarity("x", lit("A😀cd")), "STRING", ["abcd", "", None]) == [
        0.75,
        0.0,
        0.0,
    ]


def test_earliest_year_matches_only_standalone_years_in_range(apply):
    texts = ["PhD 2001, BSc (1995)", "thesis 119840, 1990s, é1980", "1899 2022 2021"]
    assert apply(earliest_year("x", 1900, 2021), "STRING", texts) == [1995, None, 2021]


def test_intersection_over_union(apply):
    boxes = [
        [0.0, 0.0, 2.0, 2.0],
        [1.0, 1.0, 2.0, 2.0],
        [2.0, 0.0, 1.0, 1.0],
        [5.0, 5.0, 1.0, 1.0],
    ]
    assert apply(
        intersection_over_union("x", lit(boxes[0])), "ARRAY<DOUBLE>", boxes
    ) == [1.0, 1 / 7, 0.0, 0.0]


def test_denormalize_channels_round_trips_and_clips(apply):
    content = bytes([0, 255, 51, 102, 0, 255])
    (restored,) = apply(
        denormalize_channels(normalize_channels(bytes_to_intensities("x"))),
        "BINARY",
        [content],
    )
    assert restored == pytest.approx([byte / 255 for byte in content])
    assert apply(denormalize_channels("x"), "ARRAY<DOUBLE>", [[-9.0, 9.0, 0.0]]) == [
        [0.0, 1.0, 0.406]
    ]


def test_parse_html_tolerates_unclosed_and_unmatched_tags():
    html = "<UL><li>a<ul><li>b</ul><li>c&nbsp; d<br></span></UL><p class='x y'>e<div>f</div><style>g</style>"
    page = parse_html(html)
    assert [item.text for item in page.find_all("li")] == ["ab", "b", "c d"]
    assert page.first_text(css_class="y") == "e"
    assert page.text == "abc def"
