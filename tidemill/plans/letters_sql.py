"""Nearest-centroid letter classification in DuckDB SQL."""

NEAREST_TEMPLATE = """
WITH pixels AS (
    SELECT image_id, letter, generate_subscripts(pixels, 1) AS place, unnest(pixels) / 255 AS grey
    FROM letter_images
    WHERE len(pixels) = 784 AND list_count(pixels) = 784 AND list_min(pixels) >= 0 AND list_max(pixels) <= 255
), templates AS (
    SELECT letter AS prediction, place, avg(grey) AS mean_grey FROM pixels WHERE letter BETWEEN 0 AND 25 GROUP BY ALL
), distances AS (
    SELECT image_id, letter, prediction, sum((grey - mean_grey) * (grey - mean_grey)) AS distance
    FROM pixels JOIN templates USING (place) GROUP BY ALL
)
SELECT image_id, prediction, chr(65 + prediction) AS predicted_name,
    CASE WHEN letter BETWEEN 0 AND 25 THEN letter = prediction END AS correct
FROM distances QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY round(distance, 6), prediction) = 1
"""
