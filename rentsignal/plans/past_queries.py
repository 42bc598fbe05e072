"""Training features as they could have been known when each listing arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentsignal.functions.columns import encode_label
from rentsignal.operators.encoders import ENTITY_KEYS
from rentsignal.operators.past_encodings import point_in_time
from rentsignal.operators.rows import training_rows
from rentsignal.plans.listing_queries import CODE_CASE, TRAIN_CTE
from rentsignal.plans.workspace import Workspace
from rentsignal.sources.artifacts import load_table, save_table
from rentsignal.sources.tables import read_rentals


def run_point_in_time_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training listing's manager and building, encoded from earlier listings only."""
    ws = Workspace.for_data(spark, data_dir, "past", inputs=("rentals",))
    rows = training_rows(read_rentals(spark, data_dir)).select("row_id", "manager_id", "building_id", "received_at", encode_label("interest_level").alias("label"))
    save_table(rows, ws.path("labelled"))  # narrow rows, read several times below
    encoded = point_in_time(load_table(spark, ws.path("labelled")), ENTITY_KEYS)
    return encoded.select("row_id", "label", "manager_seen", "manager_score", "manager_code", "building_seen", "building_score")


#: Every row against every earlier one.
POINT_IN_TIME_SQL = f"""WITH {TRAIN_CTE},
managers AS (
    SELECT a.row_id, a.manager_id = b.manager_id AS own, count_if(b.label = 0) AS n0, count_if(b.label = 1) AS n1,
           count_if(b.label = 2) AS n2, count(*) AS n, avg(b.label) AS score
    FROM labelled a JOIN labelled b ON b.received_at < a.received_at GROUP BY a.row_id, a.manager_id, b.manager_id
),
buildings AS (
    SELECT a.row_id, a.building_id = b.building_id AS own, count(*) AS n, avg(b.label) AS score
    FROM labelled a JOIN labelled b ON b.received_at < a.received_at GROUP BY a.row_id, a.building_id, b.building_id
),
unseen AS (
    SELECT row_id, (SELECT avg(score) FROM managers m WHERE m.row_id = l.row_id) AS manager_score,
           (SELECT avg(score) FROM buildings b WHERE b.row_id = l.row_id) AS building_score
    FROM labelled l
)
SELECT l.row_id, l.label, coalesce(m.n, 0) AS manager_seen, coalesce(m.score, u.manager_score) AS manager_score,
       CASE WHEN m.n IS NULL THEN -1 ELSE {CODE_CASE} END AS manager_code,
       coalesce(b.n, 0) AS building_seen, coalesce(b.score, u.building_score) AS building_score
FROM labelled l JOIN unseen u USING (row_id)
LEFT JOIN managers m ON m.row_id = l.row_id AND m.own LEFT JOIN buildings b ON b.row_id = l.row_id AND b.own"""
