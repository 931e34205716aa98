"""End-to-end tests that run each job on its input file format and check its outputs and report."""

import json
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from datalathe.cli import main
from datalathe.jobs import JOBS
from datalathe.jobs.queries import available_queries
from datalathe.plans import faculty, geocoding, listings
from datalathe.sources.delimited import read_csv, write_csv
from datalathe.sources.tables import load_table
from tests.helpers import assert_rows, read_pandas
from tests.test_images import (
    BOX_SCHEMA,
    DETECTION_SCHEMA,
    IMAGE_SCHEMA,
    make_box_images,
)


def result(output_dir: Path, name: str) -> pd.DataFrame:
    return pd.read_parquet(output_dir / f"{name}.parquet")


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a helper that runs a CLI command with keyword options and returns its report and output directory."""

    def run_job(command: str, **options) -> tuple[dict, Path]:
        args = [command, "--output", str(tmp_path / command)]
        for name, value in options.items():
            args += [
                f"--{name.replace('_', '-')}",
                *map(str, value if isinstance(value, list) else [value]),
            ]
        main(args)
        return json.loads(capsys.readouterr().out), tmp_path / command

    return run_job


@pytest.fixture
def as_csv(spark, small_tables, tmp_path):
    """Provide a helper that exports a sample table, or a subset of its rows and columns, to CSV."""

    def export_table(
        name: str, separator: str = ",", where: str = "true", columns: str = "*"
    ) -> str:
        path = str(tmp_path / f"{name}-{len(list(tmp_path.iterdir()))}.csv")
        write_csv(
            load_table(spark, small_tables, name).where(where).select(*columns.split()),
            path,
            separator,
        )
        return path

    return export_table


@pytest.fixture
def text_file(tmp_path):
    def write_file(name: str, content: str | bytes) -> Path:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
        return tmp_path / name

    return write_file


def test_tax_roll_jobs(run, as_csv, small_tables):
    roll = read_pandas(small_tables, "property_tax")
    path = as_csv("property_tax", ";")
    assert run("load-roll", roll=path)[0] == {"rows": len(roll), "columns": 15}
    with pytest.raises(AnalysisException, match="already exists"):
        run("load-roll", roll=path)

    report, output_dir = run("construction-report", roll=path)
    assert report["year_missing_pct"] == pytest.approx(
        100 * roll.year_built.isna().mean()
    )
    assert (
        result(output_dir, "recent_series").properties.sum()
        == roll.year_built.between(1990, 2018).sum()
    )
    assert (
        result(output_dir, "recent_histogram").frequency.sum()
        == roll.year_built.between(1990, 2020).sum()
    )

    _, output_dir = run("price-study", roll=as_csv("property_tax"))
    assert len(result(output_dir, "correlations")) == 3

    _, output_dir = run(
        "profile-table",
        table=f"{small_tables}/property_tax.parquet",
        ids=list(roll.columns[:-2]),
    )
    assert set(result(output_dir, "pairs").column_a) == {"lot_area", "conveyance_price"}
    overview = result(output_dir, "overview").groupby("column_name")
    assert overview.distinct_values.first().to_dict() == roll.nunique().to_dict()
    assert set(overview.frequency.sum()) == {len(roll)}


def test_mapping_jobs(spark, run, as_csv, text_file, small_tables):
    records = (
        read_pandas(small_tables, "postal_lines").sort_values("line_no").record_bytes
    )
    postal_path = text_file("postal.txt", b"\n".join(records))
    assert run("parse-postal-file", lines=postal_path)[0] == {
        "non_empty_lines": sum(map(bool, records)),
        "fields": 32,
    }

    locations = run("build-locations", lines=postal_path)[1] / "locations.parquet"
    assert_rows(
        spark.read.parquet(str(locations)),
        geocoding.postal_code_locations(spark, small_tables).collect(),
    )

    _, output_dir = run(
        "geocode-sales",
        sales=as_csv("property_tax"),
        locations=locations,
        bins=4,
        aggregate="count",
    )
    (matrix,) = map(pd.read_csv, output_dir.glob("town_map.csv/*.csv"))
    assert matrix.lat_bin.tolist() == [4, 3, 2, 1]
    assert matrix.filter(like="lon_").sum().sum() == len(
        result(output_dir, "town_points")
    )

    report, output_dir = run(
        "map-prices", roll=as_csv("property_tax", ";"), locations=locations
    )
    (matrix,) = map(pd.read_csv, output_dir.glob("price_map.csv/*.csv"))
    assert (
        matrix.shape == (30, 32)
        and report["latitudes"]["min_lat"] < report["latitudes"]["max_lat"]
    )

    inputs = {"roll": f"{small_tables}/property_tax.parquet", "locations": locations}
    report, output_dir = run("estimate-prices", **inputs)
    run(
        "estimate-prices",
        **inputs,
        model=output_dir / "model",
        output=output_dir / "again",
    )
    assert report["n"] > 0
    assert sorted(result(output_dir / "again", "estimates").estimate) == sorted(
        result(output_dir, "estimates").estimate
    )


def test_scraped_members_round_trip_through_csv(spark, run, small_tables):
    members_df = faculty.faculty_directory_extract(spark, small_tables)
    _, output_dir = run("scrape-faculty", pages=f"{small_tables}/faculty_pages.parquet")
    assert_rows(
        read_csv(spark, str(output_dir / "members.csv"), members_df.schema),
        members_df.collect(),
    )

    member = members_df.dropna().first()
    options = {"name": member.name.upper(), "site": member.url.split("/people/")[0]}
    assert (
        run("look-up-member", pages=f"{small_tables}/faculty_pages.parquet", **options)[
            0
        ]["rank"]
        == member.rank
    )


def test_catalogs_with_different_schemas_are_matched_and_scored(run, text_file):
    report, output_dir = run(
        "match-catalogs",
        left=text_file(
            "a.csv", 'id,title,maker\na1,"Photo editor, pro",Acme\na2,Tax planner,\n'
        ),
        right=text_file(
            "b.csv",
            "key,name\nb1,ACME photo editor\nb2,Wedding planner deluxe\nb3,Mouse\n",
        ),
        true_matches=text_file("truth.csv", "a,b\na1,b1\na2,b3\n"),
        left_schema="id STRING, title STRING, maker STRING",
        right_schema="key STRING, name STRING",
        left_columns=["title", "maker"],
        right_columns=["name"],
        write_candidates=[],
    )
    assert (
        report["all_pairs"],
        report["candidate_pairs"],
        report["similar_pairs"],
    ) == (6, 2, 1)
    assert (report["match_precision"], report["match_recall"]) == (1.0, 0.5)
    assert len(result(output_dir, "candidates")) == 2


def test_listing_jobs(spark, run, as_csv, text_file, small_tables):
    path = as_csv("product_listings")
    rows = read_pandas(small_tables, "product_listings").dropna(subset="true_product")
    report, _ = run("find-similar-listings", listings=path)
    assert (
        report["least_similar"]["pair_rank"]
        == report["similar_pairs"]
        < report["all_pairs"]
    )

    true_pairs = (
        rows.merge(rows, on="true_product")
        .query("listing_id_x > listing_id_y")
        .filter(like="listing_id")
    )
    true_matches = text_file("truth.json", true_pairs.to_json(orient="values"))
    report, output_dir = run(
        "dedupe-listings", listings=path, true_matches=true_matches
    )
    assert (
        report["true_pairs"] == len(true_pairs) and (output_dir / "model.json").exists()
    )
    expected_df = listings.active_learning_dedupe(spark, small_tables)
    assert_rows(
        spark.read.parquet(str(output_dir / "pairs.parquet")), expected_df.collect()
    )


def test_anomaly_jobs_accept_custom_feature_layout(run, text_file):
    log = text_file(
        "log.csv",
        'id,features\n1,"[a,1]"\n2,"[a,2]"\n3,"[a,1]"\n4,"[b,90]"\n5,"[a,?]"\n',
    )
    options = {"log": log, "width": 2, "categorical": 0}
    assert run("encode-connections", **options)[0] == {
        "connections": 4,
        "categories": [["a", "b"]],
    }
    report, output_dir = run("detect-anomalies", **options, scaled=2, k=2)
    assert report["invalid_rows"] == 1 and result(
        output_dir, "anomalies"
    ).conn_id.tolist() == [4]


def test_streaming_jobs_can_be_rerun(run, small_tables):
    log = f"{small_tables}/connection_log.parquet"
    assert (
        len(
            run("tune-detector", log=log, cluster_counts=2, thresholds=[0.5, 0.9])[0][
                "settings"
            ]
        )
        == 2
    )
    report, output_dir = run("detect-anomalies", log=log)
    for _ in range(2):
        assert run("serve-detector", log=log, model=output_dir / "model")[0] == {
            "scored": sum(report["cluster_sizes"])
        }
    assert (
        run("track-server-windows", log=log)[0]
        == run("track-server-windows", log=log)[0]
    )


def test_search_log_job_counts_skipped_lines(run, text_file):
    lines = [
        json.dumps({"is_instructor": True, "search_ui": ui, "search_count": 1})
        for ui in "ABb"
    ]
    report, _ = run(
        "analyse-search-log",
        log=text_file("log.json", "\n".join([*lines, "{"])),
        replicates=99,
    )
    assert report["lines_left_out"] == 2 and report["independence"] == {
        "chi_squared": 0,
        "dof": 0,
        "p_value": 1,
    }


def test_study_jobs(run, as_csv, small_tables):
    subjects = as_csv("study_subjects")
    report, output_dir = run("match-subjects", subjects=subjects, by_file_order=[])
    matches = result(output_dir, "nearest_matches").dropna()
    assert (
        len(matches)
        == report["nearest_matches"]["matched"]
        > report["exact_matches"]["matched"]
    )
    assert (matches.counterfactual - matches.outcome).mean() == pytest.approx(
        report["nearest_matches"]["ate"]
    )

    report, output_dir = run(
        "model-treatment-effect", subjects=subjects, common_causes=["age", "educ"]
    )
    assert len(result(output_dir, "counterfactuals")) == report["n"]

    _, output_dir = run(
        "reweigh-decisions", subjects=f"{small_tables}/study_subjects.parquet"
    )
    train_df, test_df = (result(output_dir, name) for name in ("training", "test"))
    assert train_df.instance_weight.sum() == pytest.approx(len(train_df))
    assert "sex" not in train_df and "instance_weight" not in test_df


def test_subject_matching_can_break_ties_by_file_order(run, text_file):
    subjects = text_file(
        "subjects.csv", "id,treat,age,re78\nT2,1,30,200\nT10,1,30,900\nC1,0,30,50\n"
    )
    report, output_dir = run(
        "match-subjects",
        subjects=subjects,
        id_type="string",
        covariates="age",
        by_file_order=[],
    )
    assert [method["ate"] for method in report.values()] == [150, 150, 150]
    assert sorted(result(output_dir, "row_numbers").values.tolist()) == [
        [1, "T2"],
        [2, "T10"],
        [3, "C1"],
    ]


def test_run_query_resolves_name_and_rejects_unknown_query(run, small_tables):
    assert (
        run("run-query", name="subject_age_by_sex", data_dir=small_tables)[0]["rows"]
        == 2
    )
    with pytest.raises(ValueError, match="choose from active_learning_dedupe"):
        run("run-query", name="ages", data_dir=small_tables)


def test_feature_jobs(run, as_csv, text_file, small_tables):
    relationship = {
        "parent": "nation",
        "parent_key": ["n_nationkey"],
        "child": "customer",
        "child_key": ["c_nationkey"],
    }
    report, _ = run(
        "validate-tables",
        data_dir=small_tables,
        declaration=text_file("links.json", json.dumps([relationship])),
    )
    assert report["relationships"][0]["is_valid"]

    order_lines = as_csv("order_products")
    assert (
        run("build-shopper-features", order_lines=order_lines)[0]["features"] == 55 + 8
    )
    report, output_dir = run(
        "forecast-buyers", order_lines=order_lines, cutoff="2023-02-15"
    )
    matrix = result(output_dir, "feature_matrix")
    assert sum(report["label_counts"].values()) == len(matrix) and set(
        report["usefulness_by_fold"][0]
    ) < set(matrix)
    assert len(matrix.filter(like=" is unknown").columns) == 7
    assert run("recommend", order_lines=order_lines, cutoff="2023-02-15", count=2)[
        0
    ] == {"recommendations": 2 * len(matrix)}


def test_graph_jobs(run, text_file):
    edges = text_file("edges.txt", "0 1\n0 2\n0 3\n0 4\n1 2\n2 1\n7 8\n")
    assert run("analyse-network", edges=edges)[0] == {
        "edges": 6,
        "vertices": 7,
        "components": 2,
    }
    assert run("measure-paths", edges=edges)[0]["diameter"]["upper_bound"] == 2
    report, output_dir = run("rank-influencers", edges=edges, ego_rank=0.2)
    assert report["vertices"] == 2 and result(output_dir, "edges").values.tolist() == [
        [1, 2, 2]
    ]

    adjacency_path = text_file("lists.json", '{"name": "A", "knows": ["B", "B"]}')
    assert run("index-graph", lists=adjacency_path)[0] == {"vertices": 2, "edges": 1}
    graphml_path = text_file(
        "g.xml",
        '<graphml><key id="k" for="node" attr.name="name"/><node id="a"/></graphml>',
    )
    assert run("load-graphml", files=graphml_path)[0] == {
        "vertex_properties": ["name"],
        "edge_properties": [],
    }


def test_model_training_and_explanation_jobs(run, as_csv, text_file):
    table_path = as_csv(
        "forest_cover", columns="cell_id elevation slope road_distance cover_type"
    )
    report, output_dir = run("train-models", table=table_path)
    assert [row["model"] for row in report["test_quality"]] == ["boosted", "neural"]
    report, _ = run("explain-models", table=table_path, models=output_dir / "models")
    assert report["most_important"][0]["feature"] == "elevation"
    reordered_path = as_csv(
        "forest_cover", columns="cell_id slope elevation road_distance cover_type"
    )
    with pytest.raises(ValueError, match="the models take the features"):
        run("explain-models", table=reordered_path, models=output_dir / "models")

    log = text_file(
        "log.csv",
        "run,epoch,phase,batch,loss,correct\nr,1,val,0,0.7,false\nr,2,val,0,0.2,true\n",
    )
    assert run("summarise-runs", log=log)[0] == {
        "best_epochs": [{"run_name": "r", "epoch": 2, "accuracy": 1.0}]
    }


def test_nlp_jobs(run, text_file, small_tables):
    phrases = f"{small_tables}/review_phrases.parquet"
    vocabulary = f"{small_tables}/vocabulary.parquet"
    assert (
        0
        < run("annotate-phrases", phrases=phrases, vocabulary=vocabulary)[0][
            "lexicon_accuracy"
        ]
        <= 1
    )
    assert (
        run("annotate-grammar", sentences=f"{small_tables}/corpus_sentences.parquet")[
            0
        ]["pos"]
        > 0.6
    )
    report, _ = run(
        "screen-toxicity",
        **{name: f"{small_tables}/{name}.parquet" for name in ("documents", "labels")},
    )
    assert (
        report["model"]["accuracy"] >= report["commoner_label"]["accuracy"]
        and report["most_toxic_sources"]
    )

    report, output_dir = run("train-sentiment", phrases=phrases)
    assert len(report["trials"]) == 4
    new_phrases = text_file("new.csv", "id,phrase\n1,hello\n2,\n")
    assert (
        run("score-sentiment", phrases=new_phrases, model=output_dir / "model")[0][
            "phrases"
        ]
        == 2
    )

    report, _ = run(
        "explore-words",
        vocabulary=vocabulary,
        seeds="king",
        positive=["woman", "king"],
        negative="man",
    )
    assert {row["question"]: row["word"] for row in report["best"]} == {
        "king": "queen",
        "woman+king-man": "queen",
    }
    assert (
        run("link-neighbors", vectors=f"{small_tables}/embeddings.parquet", count=2)[0][
            "links"
        ]
        == 1000
    )
    assert (
        len(
            run("find-topics", documents=f"{small_tables}/documents.parquet", topics=2)[
                0
            ]["topics"]
        )
        == 2
    )


def test_sequence_job_respects_max_length_and_batch_size(run, small_tables):
    inputs = {
        "phrases": f"{small_tables}/review_phrases.parquet",
        "vocabulary": f"{small_tables}/vocabulary.parquet",
    }
    report, output_dir = run("prepare-sequences", **inputs, max_length=8, batch_size=16)
    sequences = result(output_dir, "sequences")
    assert (
        report["sequences"] == len(read_pandas(small_tables, "review_phrases"))
        and report["embeddings"]["zero"] == 1
    )
    assert (
        sequences.token_ids.map(len).max() == 8
        and sequences.groupby(["split_name", "batch_no"]).size().max() == 16
    )
    assert set(sequences.token_ids.explode()) <= set(
        result(output_dir, "embedding_matrix").token_id
    )


def test_image_jobs(run, table, text_file, tmp_path):
    for name in ("train/moths/1.rgb", "train/beetles/2.rgb", "val/moths/3.rgb"):
        text_file(f"photos/{name}", b"abc")
    report, _ = run("normalize-images", folder=tmp_path / "photos")
    assert report == {
        "images_per_split": {"train": 2, "val": 1},
        "class_names": ["beetles", "moths"],
    }

    box = [0.0, 0.0, 1.0, 1.0]
    table(make_box_images(500, side=4), IMAGE_SCHEMA).write.parquet(
        str(tmp_path / "images")
    )
    table([(1, 0, 1, box), (1, 1, 2, box)], BOX_SCHEMA).write.parquet(
        str(tmp_path / "boxes")
    )
    table([(1, 0, 1, 0.5, box)], DETECTION_SCHEMA).write.parquet(
        str(tmp_path / "found")
    )
    assert run("regress-boxes", images=tmp_path / "images", side=4)[0]["mean_iou"] > 0.9
    report, _ = run(
        "evaluate-detections", boxes=tmp_path / "boxes", detections=tmp_path / "found"
    )
    assert report == {"mean_average_precision": 0.5}


def test_photo_jobs(run, text_file, tmp_path, small_tables):
    labeled_photos = read_pandas(small_tables, "photos").dropna()
    for photo in labeled_photos.itertuples():
        text_file(
            f"photos/{photo.split_name}/{photo.class_name}/{photo.photo_id}.png",
            photo.content or b"?",
        )
    inputs = {
        "folder": tmp_path / "photos",
        "network": f"{small_tables}/photo_network.parquet",
    }
    assert sum(
        row["count"] for row in run("label-photos", **inputs)[0]["labels"]
    ) == len(labeled_photos)
    report, output_dir = run("classify-images", **inputs)
    assert (
        report["splits"][0]["accuracy"] > 0.9 and (output_dir / "last_layer").exists()
    )
    assert report["splits"][0]["loss"] < 0.5 and set(
        result(output_dir, "class_names").class_name
    ) == {"beetles", "moths"}


def test_term_weighting_and_topic_factorization_jobs(run, as_csv):
    documents = as_csv("documents", where="doc_id < 30")
    report, output_dir = run("weigh-terms", documents=documents)
    assert report == {"documents": 30, "weights": len(result(output_dir, "weights"))}
    report, _ = run("factorise-topics", documents=documents, topics=2)
    assert [len(terms) for terms in report["topics"]] == [10, 10] and report[
        "converged"
    ]


def test_saved_index_finds_neighbors_for_new_phrases(run, as_csv, small_tables):
    corpus_path, queries_path = (
        as_csv(
            "review_phrases",
            where=f"phrase_id % 2 = {parity}",
            columns="phrase_id phrase",
        )
        for parity in "01"
    )
    vocabulary = f"{small_tables}/vocabulary.parquet"
    _, output_dir = run(
        "build-index", items=corpus_path, vocabulary=vocabulary, count=3
    )
    report, output_dir = run(
        "search-index",
        index=output_dir / "index",
        items=queries_path,
        vocabulary=vocabulary,
    )
    assert (
        report["links"] == 3 * len(result(output_dir, "queries"))
        and report["recall"] >= 0.9
    )


def test_best_window_model_is_saved_and_applied(run, small_tables):
    log = f"{small_tables}/connection_log.parquet"
    report, output_dir = run(
        "compare-windows", log=log, cutoff="2023-02-03", minutes=[30, 600]
    )
    _, inference_dir = run("predict-failures", log=log, model=output_dir / "model.json")
    best_predictions = result(output_dir, "predictions").query("is_best")
    assert set(best_predictions.window_minutes) == {report["best_minutes"]}
    assert len(best_predictions.merge(result(inference_dir, "predictions"))) == len(
        best_predictions
    )


def test_saved_ensemble_reproduces_predictions(run, as_csv):
    table_path = as_csv("forest_cover", columns="cell_id elevation slope cover_type")
    report, output_dir = run("train-ensemble", table=table_path, folds=2, bags=1)
    assert (
        len(report["trials"]) == 9
        and sum(trial["chosen"] for trial in report["trials"]) == 3
    )
    _, inference_dir = run(
        "apply-ensemble", table=table_path, models=output_dir / "models"
    )
    test_predictions = result(output_dir, "predictions")
    assert (
        len(test_predictions.merge(result(inference_dir, "predictions")))
        == len(test_predictions)
        > 0
    )


def test_find_bridges_and_split_pages_jobs(run, small_tables, tmp_path):
    (tmp_path / "edges.txt").write_text("1 2\n2 3\n3 1\n3 4\n4 5\n")
    report, _ = run("find-bridges", edges=tmp_path / "edges.txt")
    assert report["bridges"] == 2 and report["most_critical"][0] == {
        "low_vertex": 3,
        "high_vertex": 4,
        "cut_off": 2,
    }
    assert (
        min(run("split-pages", pages=f"{small_tables}/pages.parquet")[0].values()) > 0
    )


def test_docs_list_every_job_and_query():
    docs = "".join(
        (Path(__file__).parents[1] / name).read_text()
        for name in ("README.md", "docs/queries.md")
    )
    names = [*available_queries(), *(job.__name__.replace("_", "-") for job in JOBS)]
    assert [name for name in names if name not in docs] == []
