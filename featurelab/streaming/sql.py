"""DuckDB reference queries that compute each streaming job's expected output from full tables."""

from featurelab.plans.passengers.sql import (
    MANIFEST_CSV_INGEST,
    LATEST_RECORDS,
    PASSENGER_COLUMNS,
    build_preprocessing_sql,
)
from featurelab.plans.runs.sql import LATEST_ENTRIES, VALID_SCORES
from featurelab.plans.text.sql import VOCABULARY_BUILD

STREAM_MANIFEST_UPSERT = f"""
WITH newest AS {LATEST_RECORDS}
SELECT {PASSENGER_COLUMNS}, line_id AS source_line_id FROM newest
UNION ALL SELECT {PASSENGER_COLUMNS}, NULL FROM passengers ANTI JOIN newest USING (passenger_id)"""

STREAM_PASSENGER_FEATURES = f"""
WITH accepted AS (FROM ({MANIFEST_CSV_INGEST}) WHERE status = 'ok')
SELECT line_id, passenger_id, age_z, fare_z, embarked, sex_encoded, title, is_alone
FROM {build_preprocessing_sql("passengers", "accepted")}"""

STREAM_VOCABULARY = VOCABULARY_BUILD

STREAM_EPOCH_METRICS = f"""
SELECT run_id, epoch, split, noise_type, noise_level, count(*) AS samples,
       avg(correct) AS accuracy, avg(loss) AS loss
FROM {VALID_SCORES} GROUP BY ALL"""

STREAM_RUN_STANDINGS = f"""
SELECT run_id, study_id, model_family, framework, epoch AS last_epoch, loss AS val_loss,
       accuracy AS val_accuracy
FROM {LATEST_ENTRIES} LEFT JOIN training_runs USING (run_id) WHERE split = 'val'
QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)"""
