import struct

import numpy as np
import pytest
from pyspark.errors import PySparkException

from datalathe.functions.images import decode_image
from datalathe.operators.graph.structure import with_endpoint_properties
from datalathe.runtime import session_settings
from datalathe.sources.delimited import MULTILINE_SETTING, read_csv, write_csv
from datalathe.sources.fixed_width import Field, parse_fixed_width, read_layout
from datalathe.sources.graphs import (
    read_graphml_properties,
    read_edge_list,
    read_graphml,
)
from datalathe.sources.images import read_image_folder, read_photos
from datalathe.sources.lines import read_lines
from datalathe.sources.tables import read_numeric_records, read_records, read_table
from tests.helpers import assert_rows


@pytest.mark.parametrize("separator", [";", ","])
def test_csv_round_trip_preserves_values(spark, table, tmp_path, separator):
    texts = [
        None,
        "",
        " ",
        " a;b,c ",
        '"',
        '""',
        'say "x";',
        "\\",
        '\\"',
        "é😀",
        "#",
        "NULL",
    ]
    texts += ["a\nb", "a\r\nb", "a\rb", "\n"]
    rows = [(text, i, text) for i, text in enumerate(texts)] + [(None, None, None)]
    schema = "first STRING, n INT, last STRING"
    write_csv(table(rows, schema), str(tmp_path / "t"), separator)
    assert_rows(
        read_csv(spark, str(tmp_path / "t"), schema, separator, multiline=True), rows
    )


def test_read_csv_handles_crlf_and_bom(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes('﻿id,name\r\n1,"a, b"\r\n2,c\r\n'.encode())
    assert_rows(
        read_csv(spark, str(tmp_path / "t.csv"), "id INT, name STRING"),
        [(1, "a, b"), (2, "c")],
    )


def test_large_csv_is_split_into_partitions_unless_multiline(
    spark, small_tables, tmp_path
):
    lines = read_table(
        spark, f"{small_tables}/order_products.parquet", "order_products"
    )
    path = str(tmp_path / "t")
    write_csv(lines.coalesce(1), path)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        partitioned_df = read_table(spark, path, "order_products")
        assert partitioned_df.rdd.getNumPartitions() > 5
        assert_rows(partitioned_df, lines.collect())
        with session_settings(spark, {MULTILINE_SETTING: "true"}):
            assert read_table(spark, path, "order_products").rdd.getNumPartitions() == 1


def test_read_csv_matches_columns_by_name_and_rejects_header_mismatch(spark, tmp_path):
    (tmp_path / "t.csv").write_text("B,a\n1,2\n")
    assert read_csv(spark, str(tmp_path / "t.csv"), "a INT, b INT").collect() == [
        (2, 1)
    ]
    with pytest.raises(ValueError, match="header"):
        read_csv(spark, str(tmp_path / "t.csv"), "a INT, c INT")


def test_malformed_record_fails_job(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id\nseven\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path / "t.csv"), "id INT").collect()


def test_csv_requires_schema_unless_read_as_numeric(spark, tmp_path):
    (tmp_path / "t.csv").write_text(",age,pay rate\nA1,30,1.5\nA2,,2\n")
    assert_rows(
        read_numeric_records(spark, str(tmp_path / "t.csv"), "string"),
        [("A1", 30.0, 1.5), ("A2", None, 2.0)],
    )
    with pytest.raises(ValueError, match="schema"):
        read_records(spark, str(tmp_path / "t.csv"))


def test_parses_fixed_width_records_using_layout_file(spark, tmp_path):
    layout = '﻿Position,Size,Type,Field name,Description\n6,4,N,Height,"Metres, ©"\n1,5,C,Place name,Town\n'
    (tmp_path / "layout.csv").write_text(layout)
    (tmp_path / "lines.txt").write_bytes(
        "Évé   1.5rest\r\n\n007\n     n/a \n".encode("latin-1")
    )
    fields = read_layout(spark, str(tmp_path / "layout.csv"))
    assert fields == [Field("Place name", 1, 5), Field("Height", 6, 4, is_number=True)]
    records = parse_fixed_width(read_lines(spark, str(tmp_path / "lines.txt")), fields)
    assert_rows(records, [(1, "Évé", 1.5), (3, "007", None), (4, None, None)])


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    for name, numbers in (("a.txt", range(1, 301)), ("b.txt", range(301, 401))):
        (tmp_path / name).write_text("".join(f"{number}\n" for number in numbers))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = read_lines(spark, str(tmp_path)).collect()
    assert sorted((line.line_no, int(line.record_bytes)) for line in lines) == [
        (n, n) for n in range(1, 401)
    ]


def test_read_edge_list_skips_comments_and_rejects_malformed_lines(spark, tmp_path):
    (tmp_path / "good.txt").write_text("# ids\n1 2\n\n 3\t 4 0.5\r\n")
    (tmp_path / "bad.txt").write_text("1 two\n")
    assert_rows(read_edge_list(spark, str(tmp_path / "good.txt")), [(1, 2), (3, 4)])
    with pytest.raises(PySparkException, match="not a pair of ids"):
        read_edge_list(spark, str(tmp_path / "bad.txt")).collect()


def test_reads_graphml_from_multiple_files(spark, tmp_path):
    (tmp_path / "a.xml").write_text("""<?xml version="1.0"?>
        <graphml><key id="k0" for="node" attr.name="name"/><key id="k1" for="node" attr.name="age"/>
        <key id="k2" for="edge" attr.name="weight"/><graph edgedefault="undirected">
        <node id="n0"><data key="k1">7</data><data key="k0"> R&amp;D &lt;0&gt;</data></node><node id="n1"/>
        </graph></graphml>""")
    (tmp_path / "b.xml").write_text("""<graphml><graph>
        <edge source="n0" target="n1"><data key="k2">2.5</data></edge><edge source="n9" target="n0"/>
        </graph></graphml>""")
    assert read_graphml_properties(spark, str(tmp_path)) == {
        "node": {"name": "k0", "age": "k1"},
        "edge": {"weight": "k2"},
    }
    graph = read_graphml(spark, str(tmp_path), "name STRING", "weight DOUBLE")
    expected = [
        ("n0", "n1", " R&D <0>", None, 2.5),
        ("n9", "n0", None, " R&D <0>", None),
    ]
    assert_rows(with_endpoint_properties(graph.edges, graph.vertices), expected)


def test_images_are_labelled_by_folder(spark, tmp_path):
    for name in ("train/wasps/a.1.rgb", "train/red ants/b.rgb", "val/wasps/c"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"xyz")
    expected = [
        ("a.1", "train", "wasps", 1),
        ("b", "train", "red ants", 0),
        ("c", "val", "wasps", 1),
    ]
    assert_rows(read_image_folder(spark, str(tmp_path)).drop("content"), expected)


def write_bitmap(path, pixels: np.ndarray) -> None:
    """Write an RGB array of shape (height, width, 3) as a BMP file. The width must be a multiple of four."""
    height, width, _ = pixels.shape
    header = struct.pack(
        "<2sI4xIIiiHH24x", b"BM", 54 + pixels.size, 54, 40, width, height, 1, 24
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(header + pixels[::-1, :, ::-1].astype(np.uint8).tobytes())


def test_photos_are_decoded_unless_corrupt(spark, tmp_path):
    pixels = np.random.default_rng(0).integers(0, 256, (3, 4, 3))
    write_bitmap(tmp_path / "train" / "red ants+" / "ant.bmp", pixels)
    # Create a synthetic corrupt image for this test.
    (tmp_path / "train" / "red ants+" / "broken.jpg").write_bytes(b"not an image")
    valid, corrupt = sorted(read_photos(spark, str(tmp_path)).collect())
    assert (
        valid[:4] == ("ant", "train", "red ants+", 0)
        and (decode_image(valid.content.asDict()) == pixels).all()
    )
    assert decode_image(corrupt.content.asDict()) is None
