"""DuckDB reference queries for the passenger jobs, using views named after the source tables."""

_SCALED_COLUMNS = ("age", "fare", "sibsp", "parch", "family_size")
_COLUMN_TYPES = {
    "passenger_id": "bigint",
    "survived": "int",
    "pclass": "int",
    "full_name": "string",
    "sex": "string",
    "age": "double",
    "sibsp": "int",
    "parch": "int",
    "ticket": "string",
    "fare": "double",
    "cabin": "string",
    "embarked": "string",
}
PASSENGER_COLUMNS = ", ".join(_COLUMN_TYPES)


def build_cleaning_sql(source: str) -> str:
    """Build a subquery that converts missing values to null and adds unscaled derived features."""
    return rf"""(
    SELECT *, sibsp::BIGINT + parch + 1 AS family_size,
           coalesce(family_size = 1, false)::INT AS is_alone,
           (cabin IS NOT NULL)::INT AS has_cabin,
           left(cabin, 1) AS deck,
           nullif(regexp_extract(full_name, '([A-Za-z]+)\.', 1), '') AS raw_title,
           if(raw_title IN ('Mr', 'Miss', 'Mrs', 'Master'), raw_title, 'Rare') AS title
    FROM (SELECT * REPLACE (
              nullif(full_name, '') AS full_name, nullif(sex, '') AS sex,
              if(isnan(age), NULL, age) AS age, nullif(ticket, '') AS ticket,
              if(isnan(fare), NULL, fare) AS fare, nullif(cabin, '') AS cabin,
              nullif(embarked, '') AS embarked)
          FROM {source}))"""


def _build_z_scores_sql(fit_source: str) -> str:
    return ", ".join(f"""({name} - (SELECT avg({name}) FROM {fit_source}))
            / (SELECT if(min({name}) = max({name}), 'inf'::DOUBLE, stddev_pop({name}))
               FROM {fit_source}) AS {name}_z""" for name in _SCALED_COLUMNS)


def build_preprocessing_sql(
    fit_source: str, transform_source: str, tie_break: str = "embarked"
) -> str:
    """Build a subquery that imputes, encodes and scales ``transform_source``.

    All statistics are computed from ``fit_source``.
    """
    return f"""(
    WITH known AS {build_cleaning_sql(fit_source)},
    medians AS (SELECT pclass, sex, median(age) AS median_age FROM known GROUP BY ALL),
    port AS (SELECT embarked FROM known WHERE embarked IS NOT NULL
             GROUP BY embarked ORDER BY count(*) DESC, {tie_break} LIMIT 1),
    sexes AS (SELECT sex, (row_number() OVER (ORDER BY sex) - 1)::INT AS sex_encoded
              FROM known WHERE sex IS NOT NULL GROUP BY sex),
    known_filled AS (SELECT * REPLACE (coalesce(age, median_age) AS age)
                     FROM known LEFT JOIN medians USING (pclass, sex)),
    filled AS (SELECT * REPLACE (coalesce(age, median_age) AS age,
                                 coalesce(embarked, (FROM port)) AS embarked),
                      age AS given_age, embarked AS given_embarked
               FROM {build_cleaning_sql(transform_source)} LEFT JOIN medians USING (pclass, sex)
               LEFT JOIN sexes USING (sex))
    SELECT *, {_build_z_scores_sql("known_filled")} FROM filled)"""


def _build_unpivot_sql(source: str, columns: tuple[str, ...], data_type: str) -> str:
    selects = (
        f"SELECT '{name}' AS column_name, {name}::{data_type} AS v, passenger_id FROM source"
        for name in columns
    )
    source_with_null_row = (
        f"(FROM {source} UNION ALL BY NAME SELECT NULL AS passenger_id)"
    )
    return f"(WITH source AS {source_with_null_row} {' UNION ALL '.join(selects)})"


def _build_fixed_features_sql(source: str) -> str:
    levels = {
        "embarked": ("C", "Q", "S"),
        "title": ("Master", "Miss", "Mr", "Mrs", "Rare"),
        "deck": ("A", "B", "C", "D", "E", "F", "G"),
    }
    indicators = ", ".join(
        f"coalesce({name} = '{level}', false)::INT AS {name}_{level.lower()}"
        for name in levels
        for level in levels[name]
    )
    return f"""
SELECT passenger_id, survived, pclass, age_z AS age, sex_encoded, fare_z AS fare, sibsp_z AS sibsp,
       parch_z AS parch, family_size_z AS family_size, is_alone, has_cabin, {indicators}
FROM {build_preprocessing_sql(source, source)}"""


_CLEANED = build_cleaning_sql("passengers")
_PREPARED = build_preprocessing_sql("passengers", "passengers")
_PASSENGERS_WITH_VALID_SEX = "(FROM passengers WHERE sex IN ('female', 'male'))"

PASSENGER_FEATURES_FIXED = _build_fixed_features_sql("passengers")

PASSENGER_FEATURES_OPEN = f"""
WITH features AS (
    SELECT *, ['Embarked_' || embarked, 'Title_' || title,
               'Deck_' || coalesce(deck, 'Unknown')] AS own
    FROM {build_preprocessing_sql(_PASSENGERS_WITH_VALID_SEX, _PASSENGERS_WITH_VALID_SEX, "min(passenger_id)")}),
levels AS (
    SELECT own[family] AS name, family, min(passenger_id) AS seen
    FROM features, range(1, 4) r(family) WHERE own[family] IS NOT NULL GROUP BY ALL)
SELECT passenger_id, survived, pclass, age_z AS age, (sex = 'male')::INT AS sex_encoded,
       fare_z AS fare, sibsp_z AS sibsp, parch_z AS parch, family_size_z AS family_size,
       is_alone, has_cabin,
       [coalesce(list_contains(own, name), false)::INT FOR name IN names] AS indicators,
       [name FOR name IN own IF name IS NOT NULL] AS active_indicators
FROM features, (SELECT list(name ORDER BY family, seen) AS names FROM levels)"""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|)'
_IS_INTEGER = "regexp_full_match(content, '[+-]?[0-9]+')"
_IS_DECIMAL = r"""(regexp_full_match(content, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND coalesce(isfinite(try_cast(content AS DOUBLE)), false))"""
_RECORD_PATTERN = ",".join([_FIELD_PATTERN] * len(_COLUMN_TYPES))
_MANIFEST_FIELDS = f"""(
    SELECT line_id, file_name, field_no::INT AS field_no,
           if(text IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, text) AS content
    FROM (SELECT *, if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS text
          FROM (SELECT line_id, file_name, unnest(range(1, 13)) AS field_no,
                       unnest([{", ".join(f"parts.{name}" for name in _COLUMN_TYPES)}]) AS field
                FROM (SELECT *, regexp_extract(raw_line, '^{_RECORD_PATTERN}$', {list(_COLUMN_TYPES)}) AS parts
                      FROM manifest_lines
                      WHERE line_no <> 1 AND regexp_full_match(raw_line, '{_RECORD_PATTERN}')))))"""
_TYPED_FIELDS = ", ".join(
    f"if(status = 'ok', try_cast(contents[{position}] AS {data_type}), NULL) AS {name}"
    for position, (name, data_type) in enumerate(_COLUMN_TYPES.items(), 1)
)

MANIFEST_CSV_INGEST = f"""
WITH records AS (
    SELECT line_id, list(content ORDER BY field_no) AS contents,
           bool_and(CASE WHEN content IS NULL THEN field_no <> 1
                         WHEN field_no = 1
                             THEN {_IS_INTEGER} AND try_cast(content AS BIGINT) IS NOT NULL
                         WHEN field_no IN (2, 3, 7, 8)
                             THEN {_IS_INTEGER} AND try_cast(content AS INT) IS NOT NULL
                         WHEN field_no IN (6, 10) THEN {_IS_DECIMAL}
                         ELSE true END) AS valid
    FROM {_MANIFEST_FIELDS} GROUP BY line_id)
SELECT line_id,
       CASE WHEN valid IS NULL THEN 'bad_shape' WHEN valid THEN 'ok' ELSE 'bad_value' END AS status,
       {_TYPED_FIELDS}
FROM manifest_lines LEFT JOIN records USING (line_id) WHERE line_no <> 1 AND raw_line <> ''"""

LATEST_RECORDS = f"""(
    SELECT {PASSENGER_COLUMNS}, line_id
    FROM ({MANIFEST_CSV_INGEST}) JOIN manifest_lines USING (line_id) WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY passenger_id ORDER BY exported_at DESC, line_id DESC) = 1)"""

MANIFEST_TO_FEATURES = (
    f"WITH newest AS {LATEST_RECORDS} {_build_fixed_features_sql('newest')}"
)

MANIFEST_TYPE_INFERENCE = f"""
SELECT file_name, field_no, count(*) AS records, count(*) - count(content) AS missing,
       CASE WHEN bool_and(try_cast(content AS BIGINT) IS NOT NULL AND {_IS_INTEGER}) THEN 'integer'
            WHEN bool_and(content IS NULL OR {_IS_DECIMAL}) THEN 'float'
            ELSE 'text' END AS inferred_type
FROM {_MANIFEST_FIELDS} GROUP BY ALL"""

PASSENGER_CSV_EXPORT = f"SELECT {PASSENGER_COLUMNS} FROM {_CLEANED}"


def build_ordered_split_sql(table: str, key: str) -> str:
    """Build a subquery that adds ``row_index`` and a 70/15/15 train/val/test ``split``."""
    return f"""(
    SELECT * EXCLUDE (n),
           CASE WHEN row_index < floor(0.7::DOUBLE * n) THEN 'train'
                WHEN row_index < floor(0.7::DOUBLE * n) + floor(0.15::DOUBLE * n) THEN 'val'
                ELSE 'test' END AS split
    FROM (SELECT *, row_number() OVER (ORDER BY {key}) - 1 AS row_index, count(*) OVER () AS n
          FROM {table}))"""


_SPLIT = build_ordered_split_sql("passengers", "passenger_id")

ORDERED_SPLIT = f"SELECT passenger_id, row_index, split FROM {_SPLIT}"

PASSENGER_PROFILE = f"WITH given AS {_CLEANED}, filled AS {_PREPARED} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
               count(*) AS row_count, count(*) - count({name}) AS missing_before,
               (SELECT count(*) - count({name}) FROM filled) AS missing_after FROM given"""
    for position, (name, data_type) in enumerate(_COLUMN_TYPES.items(), 1)
)

PASSENGER_DESCRIBE = f"""
SELECT column_name, count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS std_value,
       min(v) AS min_value, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max_value
FROM {_build_unpivot_sql(_CLEANED, ("survived", "pclass", "age", "sibsp", "parch", "fare"), "DOUBLE")}
GROUP BY ALL"""


def build_histogram_sql(source: str) -> str:
    """Build a histogram query with 20 equal-width bins per ``column_name``.

    ``source`` must provide finite doubles in column ``v``.
    """
    return f"""
WITH finite AS {source},
spans AS (SELECT column_name, min(v) - if(min(v) = max(v), 0.5, 0) AS lo,
                 max(v) + if(min(v) = max(v), 0.5, 0) AS hi FROM finite GROUP BY ALL),
binned AS (SELECT column_name, least(floor((20 * (v - lo)) / (hi - lo)), 19)::INT AS bin_no, v
           FROM finite JOIN spans USING (column_name))
SELECT column_name, bin_no, lo + bin_no * (hi - lo) / 20 AS bin_low,
       lo + (bin_no + 1) * (hi - lo) / 20 AS bin_high, count(v) AS row_count
FROM (SELECT *, unnest(range(20))::INT AS bin_no FROM spans)
LEFT JOIN binned USING (column_name, bin_no) GROUP BY ALL"""


NUMERIC_HISTOGRAMS = build_histogram_sql(
    f"(FROM {_build_unpivot_sql(_CLEANED, ('age', 'fare'), 'DOUBLE')} WHERE isfinite(v))"
)

_RAW_TITLES = f"(SELECT * REPLACE (raw_title AS title) FROM {_CLEANED})"

CATEGORY_LEVELS = f"""
SELECT column_name, v AS level_value, count(*) AS row_count,
       row_number() OVER (PARTITION BY column_name ORDER BY min(passenger_id)) - 1 AS seen_rank,
       row_number() OVER (PARTITION BY column_name ORDER BY v) - 1 AS sorted_rank
FROM {_build_unpivot_sql(_RAW_TITLES, ("sex", "embarked", "cabin", "title", "deck"), "VARCHAR")}
WHERE v IS NOT NULL GROUP BY column_name, v"""

COLUMN_MODES = f"""
SELECT column_name, max(n) AS top_count, count(v) AS tied_values,
       arg_min(v, seen) AS mode_first_seen, min(v) AS mode_smallest
FROM (SELECT column_name, v, count(v) AS n, min(passenger_id) AS seen
      FROM {_build_unpivot_sql(_CLEANED, ("full_name", "sex", "ticket", "cabin", "embarked"), "VARCHAR")}
      GROUP BY column_name, v QUALIFY n = max(n) OVER (PARTITION BY column_name))
GROUP BY ALL"""

AGE_GROUP_MEDIANS = f"""
SELECT pclass, sex, count(*) AS row_count, count(age) AS known_ages, median(age) AS median_age
FROM {_CLEANED} WHERE pclass IS NOT NULL AND sex IS NOT NULL GROUP BY ALL"""

PASSENGER_HEAD_TAIL = f"""
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY passenger_id))::INT AS row_no,
       {PASSENGER_COLUMNS}
FROM ((SELECT 'head' AS side, * FROM passengers ORDER BY passenger_id LIMIT 5)
      UNION ALL (SELECT 'tail', * FROM passengers ORDER BY passenger_id DESC LIMIT 5))"""

IMPUTE_AGE_AND_PORT = f"""
SELECT passenger_id, age, embarked, age IS DISTINCT FROM given_age AS age_filled,
       embarked IS DISTINCT FROM given_embarked AS embarked_filled
FROM {_PREPARED}"""

PASSENGER_DERIVED_FEATURES = f"""
SELECT passenger_id, has_cabin, coalesce(deck, 'Unknown') AS deck, family_size, is_alone,
       coalesce(raw_title, 'Unknown') AS raw_title, title
FROM {_CLEANED}"""

LABEL_ENCODE_COLUMNS = f"""
SELECT passenger_id,
       if(sex IS NULL, NULL, dense_rank() OVER (ORDER BY sex NULLS LAST) - 1) AS sex_code,
       if(ticket IS NULL, NULL, dense_rank() OVER (ORDER BY ticket NULLS LAST) - 1) AS ticket_code,
       CASE sex WHEN 'female' THEN 0 WHEN 'male' THEN 1 END AS sex_mapped
FROM {_CLEANED}"""


def _levels(name: str) -> str:
    return f"coalesce(list_sort(list_distinct(list({name}))), []) AS {name}_levels"


def _flags(name: str) -> str:
    return f"[coalesce(v = {name}, false)::INT FOR v IN {name}_levels] AS {name}_flags"


ONE_HOT_INDICATORS = f"""
WITH given AS {_CLEANED}
SELECT passenger_id, {_flags("embarked")}, {_flags("title")}, {_flags("deck")}
FROM given, (SELECT {_levels("embarked")}, {_levels("title")}, {_levels("deck")} FROM given)"""

STANDARDIZE_NUMERIC = f"""
WITH given AS {_CLEANED} SELECT passenger_id, {_build_z_scores_sql("given")} FROM given"""

SCALING_CHECK = f"WITH scaled AS {_PREPARED} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({name}) AS value_count, avg({name}) AS fitted_mean,
               stddev_pop({name}) AS fitted_std, round(avg({name}_z), 6) AS scaled_mean,
               round(stddev_samp({name}_z), 6) AS scaled_std FROM scaled"""
    for name in _SCALED_COLUMNS
)

HOLDOUT_FEATURE_TRANSFORM = f"""
WITH train AS (FROM {_SPLIT} WHERE split = 'train'),
held_out AS (FROM {_SPLIT} WHERE split <> 'train')
SELECT passenger_id, age_z, fare_z, embarked, sex_encoded, {_flags("deck")}
FROM {build_preprocessing_sql("train", "held_out")}, (SELECT {_levels("deck")} FROM {build_cleaning_sql("train")})"""
