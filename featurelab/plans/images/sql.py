"""Independent DuckDB reference queries for the image jobs, run on views named after the tables."""

_CLASS_LIST = """['avion', 'auto', 'pajaro', 'gato', 'ciervo',
                  'perro', 'rana', 'caballo', 'barco', 'camion']"""
_MEANS = "[0.4914, 0.4822, 0.4465]::DOUBLE[]"
_STDS = "[0.2470, 0.2434, 0.2616]::DOUBLE[]"

_IMAGES_WITH_STATUS = """(
    SELECT *, CASE
        WHEN pixels IS NULL THEN 'no_pixels'
        WHEN (height = 32 AND width = 32 AND channels = 3) IS NOT TRUE THEN 'bad_shape'
        WHEN len(pixels) <> 3072 THEN 'bad_length'
        WHEN len([v FOR v IN pixels IF v BETWEEN 0 AND 255]) <> 3072 THEN 'bad_value'
        WHEN (label BETWEEN 0 AND 9) IS NOT TRUE THEN 'bad_label'
        WHEN (split IN ('train', 'test')) IS NOT TRUE THEN 'bad_split'
        ELSE 'ok' END AS status
    FROM images)"""
_VALID_IMAGES = f"(FROM {_IMAGES_WITH_STATUS} WHERE status = 'ok')"

WELL_FORMED_IMAGES = f"""(
    SELECT *, if(label BETWEEN 0 AND 9, {_CLASS_LIST}[label + 1], NULL) AS class_name,
           list_transform(pixels, lambda v, i:
               (v / 255 - ({_MEANS})[(i - 1) % 3 + 1]) / ({_STDS})[(i - 1) % 3 + 1]) AS normalized
    FROM {_IMAGES_WITH_STATUS} WHERE status IN ('ok', 'bad_label', 'bad_split'))"""

IMAGE_VALIDATION = f"SELECT image_id, status, len(pixels)::INT AS value_count FROM {_IMAGES_WITH_STATUS}"

IMAGE_DATASET_NORMALIZED = f"""
SELECT image_id, split, label,
       (row_number() OVER (PARTITION BY split ORDER BY image_id) - 1) // 128 AS batch_no,
       (normalized[1:3072:3] || normalized[2:3072:3] || normalized[3:3072:3])::FLOAT[] AS tensor
FROM {WELL_FORMED_IMAGES} WHERE status = 'ok'"""

CHANNEL_STATS = f"""
SELECT (place % 3)::INT AS channel, count(*) AS value_count, avg(v) / 255 AS mean_value,
       stddev_pop(v) / 255 AS std_value
FROM (SELECT unnest(pixels) AS v, unnest(range(3072)) AS place FROM {_VALID_IMAGES} WHERE split = 'train')
GROUP BY channel"""

IMAGE_DATASET_STANDARDIZED = f"""
SELECT image_id, split,
       if(means IS NULL, NULL, list_transform(pixels, lambda v, i:
           ((v / 255 - means[(i - 1) % 3 + 1]) / (stds[(i - 1) % 3 + 1] + 1e-7))::FLOAT)) AS tensor,
       [(class = label)::FLOAT FOR class IN range(10)] AS label_vector
FROM {_VALID_IMAGES}, (SELECT list(mean_value ORDER BY channel) AS means,
                        list(std_value ORDER BY channel) AS stds FROM ({CHANNEL_STATS}))"""

IMAGE_PREVIEW = f"""
WITH shown AS (FROM {WELL_FORMED_IMAGES} WHERE status = 'ok' AND split = 'train'
               ORDER BY image_id LIMIT 5)
SELECT 'normalized' AS preparation, image_id, class_name, list_min(normalized) AS tensor_min,
       list_max(normalized) AS tensor_max, pixels AS restored FROM shown
UNION ALL
SELECT 'standardized', image_id, class_name, low, high, pixels
FROM shown JOIN (
    SELECT image_id, min((v / 255 - mean_value) / (std_value + 1e-7)) AS low,
           max((v / 255 - mean_value) / (std_value + 1e-7)) AS high
    FROM (SELECT image_id, unnest(pixels) AS v, unnest(range(3072)) % 3 AS channel FROM shown)
    JOIN ({CHANNEL_STATS}) USING (channel) GROUP BY image_id) USING (image_id)"""

IMAGE_CLASS_BALANCE = f"""
SELECT split, label, {_CLASS_LIST}[label + 1] AS class_name, count(image_id) AS image_count,
       image_count / nullif(sum(image_count) OVER (PARTITION BY split), 0) AS split_share,
       min(image_id) AS first_image_id
FROM (SELECT split, unnest(range(10))::INT AS label FROM (VALUES ('train'), ('test')) s(split))
LEFT JOIN {_VALID_IMAGES} USING (split, label) GROUP BY split, label"""

IMAGE_LAYOUTS = """
WITH cells AS (
    SELECT image_id, width, channels, unnest(pixels) AS v, unnest(range(len(pixels))) AS place
    FROM images
    WHERE height > 0 AND width > 0 AND channels > 0
      AND len(pixels) = height::HUGEINT * width * channels AND list_count(pixels) = len(pixels)),
lines AS (SELECT image_id, place % channels AS c, place // channels // width AS y,
                 list(v ORDER BY place) AS line FROM cells GROUP BY ALL),
sheets AS (SELECT image_id, c, list(line ORDER BY y) AS plane FROM lines GROUP BY ALL)
SELECT image_id, list(plane ORDER BY c) AS planes, flatten(flatten(planes)) AS flat
FROM sheets GROUP BY image_id"""

IMAGE_MINMAX = """
SELECT image_id, min_value, max_value,
       [((v - min_value) / greatest(max_value - min_value, 1))::FLOAT FOR v IN pixels] AS scaled
FROM (SELECT *, list_min(pixels)::INT AS min_value, list_max(pixels)::INT AS max_value
      FROM images WHERE len(pixels) > 0 AND list_count(pixels) = len(pixels))"""

FILTER_MINMAX = """
SELECT unit_no, min_weight, max_weight,
       [if(min_weight = max_weight, 0, (v - min_weight) / (max_weight - min_weight))
        FOR v IN weights] AS scaled
FROM (SELECT *, list_min(weights)::DOUBLE AS min_weight, list_max(weights)::DOUBLE AS max_weight
      FROM network_weights WHERE network = 'conv' AND layer = 'conv1')"""
