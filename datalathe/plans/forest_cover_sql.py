"""DuckDB SQL for the forest cover train/test split."""

from datalathe.sources.tables import COVER_FEATURES


def _min_max_scale_sql(name: str) -> str:
    train_min, train_max = (
        f"{agg}({name}) FILTER (NOT is_test) OVER ()" for agg in ("min", "max")
    )
    return f"({name} - {train_min}) / greatest({train_max} - {train_min}, 1)"


COVER_SPLIT_AND_SCALE = f"""
SELECT cell_id, is_test, [{", ".join(map(_min_max_scale_sql, COVER_FEATURES))}] AS features, cover_type
FROM (SELECT *, md5(cell_id::VARCHAR) < '3333' AS is_test FROM forest_cover)
"""
