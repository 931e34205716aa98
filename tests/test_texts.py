import re
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from datalathe.operators.text_models import TextClassifier, WordCounts, tune_naive_bayes
from datalathe.operators.tokens import embedding_matrix, entity_spans
from datalathe.plans import faculty
from tests.helpers import assert_rows


def page(page_id: int, path: str, day: int, html: str | None) -> dict:
    """Build a synthetic page fetch record."""
    url = f"https://cs.example:8/people/{path}"
    return {
        "page_id": page_id,
        "url": url,
        "fetched_at": datetime(2021, 1, day),
        "html": html,
    }


def test_extracts_directory_cards_from_latest_successful_fetch(spark, tables_folder):
    html = """<script>'<div class="person">'</script><!-- <div class="person"><h4>Gone</h4></div> -->
        <DIV id=1 CLASS='card person'><div class="person-photo"><img src=x></div><H4><b>Zo&#235;&nbsp;Ek</b> ,
        Professor, retired</H4><p class="area">Logic &amp; proof<p><a href="/p?a=1&amp;b=2"> PROFILE page</a>
        <a href="https://z.example/"><i>Home</i>page</a><a href="/other">Home</a></DIV>
        <div class="person"><h4>Al Bo</h4><span class="area"> </span><a href="">Profile</a></div><a href="/">Home</a>
        <p class="person">not a card</p><div class="person"></div>"""
    stale_html = '<div class="person"><h4>Old</h4></div>'
    pages = [
        page(9, "faculty.html", 1, stale_html),
        page(2, "faculty.html", 2, stale_html),
        page(3, "faculty.html", 2, html),
    ]
    tables_dir = tables_folder(
        faculty_pages=[
            *pages,
            page(4, "faculty.html", 3, None),
            page(5, "staff.html", 1, stale_html),
        ]
    )
    expected = [
        (
            1,
            "Zoë Ek",
            "Professor, retired",
            "Logic & proof",
            "https://cs.example:8/p?a=1&b=2",
            "https://z.example/",
        ),
        (2, "Al Bo", None, None, None, None),
        (3, None, None, None, None, None),
    ]
    assert_rows(
        faculty.faculty_directory_extract(spark, tables_dir).drop("url"), expected
    )
    assert_rows(
        faculty.faculty_rank_shares(spark, tables_dir),
        [("professor, retired", 1, 1 / 3), (None, 2, 2 / 3)],
    )


def test_extracts_graduation_years_only_from_degree_list(spark, tables_folder):
    html = """<h1> EK,\n Zoe</h1><p>Room 1950</p><div class="x education">Since 1960<ul><li>PhD, thesis 119840,
        <em>2001</em><li>1995<li>1899<!-- 1970 --></ul></div><ul><li>Paper, 1980</li></ul>"""
    tables_dir = tables_folder(
        faculty_pages=[
            page(1, "faculty/ek.html", 1, html),
            page(2, "faculty/bo.html", 1, "Gone"),
        ]
    )
    graduation_years_df = faculty.faculty_graduation_years(spark, tables_dir)
    assert_rows(
        graduation_years_df.drop("url"), [("EK, Zoe", 1995, 49), (None, None, None)]
    )
    assert_rows(
        faculty.faculty_age_normality(spark, tables_dir), [(1, 49.0, None, None, None)]
    )


def test_entity_spans_use_code_point_offsets_and_respect_word_boundaries(table):
    text = "😀 Ödön's $1,200.50 million, $5 millions $3.5x ödön ÖDÖN Ödön2 a$7 "
    text += "\U00010428Ödön $2021-04-08 2021-04-088 Bob"
    gazetteer_df = table(
        [("ödön", "PERSON"), ("bob", None)], "word STRING, entity_type STRING"
    )
    spans = entity_spans(
        table([(1, text), (2, None), (3, "")], "id INT, text STRING"),
        "id",
        "text",
        gazetteer_df,
    ).collect()
    assert all(text[span.start_char : span.end_char] == span.entity for span in spans)
    assert [(span.entity, span.entity_type) for span in sorted(spans)] == [
        ("Ödön", "PERSON"),
        ("$1,200.50 million", "MONEY"),
        ("$5", "MONEY"),
        ("$3", "MONEY"),
        ("ÖDÖN", "PERSON"),
        ("$2021", "MONEY"),
        ("2021-04-08", "DATE"),
    ]


def test_embedding_matrix_fills_missing_and_invalid_vectors_deterministically(table):
    rows = [
        ("a", 4, [1.0, 2.0, 3.0]),
        ("b", 5, None),
        ("c", 7, [1.0, np.inf, 0.0]),
        ("d", 8, [1.0]),
    ]
    rows += [("e", 0, [1.0] * 3)]
    vocabulary_df = table(rows, "word STRING, token_id BIGINT, embedding ARRAY<FLOAT>")
    matrix = sorted(embedding_matrix(vocabulary_df, 3).collect())
    assert [row.token_id for row in matrix] == [0, 1, 2, 3, 4, 5, 7, 8]
    assert (matrix[0], matrix[4]) == (
        (0, "e", "zero", [0.0] * 3),
        (4, "a", "pretrained", [1.0, 2.0, 3.0]),
    )
    random_values = [
        value for row in matrix if row.origin == "random" for value in row.embedding
    ]
    assert len(set(random_values)) == 18 and max(map(abs, random_values)) <= 0.25
    assert sorted(embedding_matrix(vocabulary_df.repartition(3), 3).collect()) == matrix


def test_naive_bayes_does_not_truncate_large_vocabulary(spark, as_if_large):
    training_df = spark.range(300_000).selectExpr(
        "id", "concat('w', id) AS text", "int(id % 2) AS y"
    )
    scored_df = (
        WordCounts(training_df, "text", "y")
        .naive_bayes()
        .score(training_df, ["id", "y"], "text")
    )
    assert_rows(
        scored_df.groupBy("y", "probability").count(),
        [(0, 1 / 3, 150_000), (1, 2 / 3, 150_000)],
    )


def test_sentiment_model_handles_single_class_null_texts_and_unseen_words(
    spark, table, tmp_path
):
    training_df = table([(1, "Great", 1), (2, None, 1)], "id INT, text STRING, y INT")
    tune_naive_bayes(training_df, training_df.limit(0), "id", "text", "y").best.save(
        str(tmp_path / "model")
    )
    test_df = table(enumerate([None, "", "unseen"]), "id INT, text STRING")
    scored_df = TextClassifier.load(spark, str(tmp_path / "model")).score(
        test_df, ["id"], "text"
    )
    (probability,) = {row.probability for row in scored_df.collect()}
    assert 0.5 < probability < 1


def test_profile_lookup_matches_only_same_site_directory(spark, tables_folder):
    def render_cards(*headings: str) -> str:
        return "".join(
            f"<div class='person'><h4>{text}</h4><p class='area'>Logic</p></div>"
            for text in headings
        )

    html_by_url = {
        "a/people/faculty.html": render_cards(
            "Ann Lé, Lecturer", "ANN LÉ, Professor", "Bo Yu"
        ),
        "b/people/faculty.html": render_cards("Cy Orr, Professor"),
        "a/people/faculty/1.html": "<h1>Dr. Lé, Ann</h1>",
        "a/people/faculty/2.html": "<h1>BO&nbsp;YU</h1>",
        "a/people/faculty/3.html": "<h1>Cy Orr</h1>",
        "a/people/faculty/4.html": "<h1> </h1>",
    }
    fetched_at = datetime(2021, 1, 1)
    pages = [
        dict(page_id=page_id, url=url, fetched_at=fetched_at, html=html_by_url[url])
        for page_id, url in enumerate(html_by_url)
    ]
    actual_df = faculty.faculty_member_lookup(
        spark, tables_folder(faculty_pages=pages)
    ).drop("url")
    expected = [
        ("ann lé", 2, "Lecturer", "Logic"),
        ("bo yu", 1, None, "Logic"),
        ("cy orr", 0, None, None),
    ]
    assert_rows(actual_df, [("a", *row) for row in expected])
