"""DuckDB reference SQL for the queries in :mod:`blocktime.plans.features`."""

from blocktime.plans.inputs_sql import (
    CARRIER_INDEX,
    LABELLED_FLIGHTS,
    SCORABLE_ROWS,
    hash_bucket_sql,
)


def with_slots_sql(query: str) -> str:
    """Build SQL that adds the carrier index and both airport hash buckets to ``query``."""
    return f"""
    SELECT *, {CARRIER_INDEX} AS carrier_index,
        {hash_bucket_sql("origin", 1000)} AS origin_bucket, {hash_bucket_sql("dest", 100)} AS dest_bucket
    FROM ({query})
    """


def with_network_inputs_sql(query: str, model_filter: str) -> str:
    """Build SQL that joins ``query`` to each matching saved model and adds its ``inputs`` array."""
    return f"""
    SELECT r.*, model_name, epoch, layers,
        coalesce(carrier_vectors[carrier_index + 1], [0, 0, 0])
        || coalesce(origin_vectors[origin_bucket + 1], [0, 0, 0])
        || coalesce(dest_vectors[dest_bucket + 1], [0, 0, 0])
        || [dep_delay, taxi_out, distance] AS inputs
    FROM ({with_slots_sql(query)}) r JOIN saved_models ON {model_filter}
    """


LABELLED_POINTS = f"""
SELECT flight_id, split, ontime::DOUBLE AS label, [dep_delay, taxi_out, distance] AS features
FROM ({LABELLED_FLIGHTS})
"""

CATEGORY_SLOTS = f"""
SELECT row_id, carrier_index, origin_bucket, dest_bucket FROM ({with_slots_sql("FROM modelvars")})
"""

SPARSE_VECTORS = f"""
SELECT row_id, [entry[1]::INT FOR entry IN entries IF entry[2] <> 0] AS slots,
    [entry[2] FOR entry IN entries IF entry[2] <> 0] AS slot_values
FROM (
    SELECT row_id, [
        [carrier_index, (carrier_index >= 0)::INT],
        [15 + origin_bucket, (origin_bucket >= 0)::INT],
        [1015 + dest_bucket, (dest_bucket >= 0)::INT],
        [1115, dep_delay], [1116, taxi_out], [1117, distance]
    ] AS entries
    FROM ({with_slots_sql(SCORABLE_ROWS)})
)
"""

NETWORK_INPUTS = f"""
SELECT row_id,
    inputs[1] AS carrier_0, inputs[2] AS carrier_1, inputs[3] AS carrier_2,
    inputs[4] AS origin_0, inputs[5] AS origin_1, inputs[6] AS origin_2,
    inputs[7] AS dest_0, inputs[8] AS dest_1, inputs[9] AS dest_2,
    dep_delay, taxi_out, distance
FROM ({with_network_inputs_sql("FROM modelvars", "model_name = 'deep_10'")})
"""

HASH_COLLISIONS = f"""
WITH codes AS (
    SELECT feature, code, {hash_bucket_sql("code", "if(feature = 'origin', 1000, 100)")} AS bucket,
        count(*) AS n
    FROM (UNPIVOT modelvars ON origin, dest INTO NAME feature VALUE code)
    WHERE code <> '' GROUP BY ALL
)
SELECT feature, bucket, count(*) AS codes, sum(n)::BIGINT AS row_count,
    first(code ORDER BY n DESC, code) AS top_code, max(n) / sum(n) AS top_share
FROM codes GROUP BY feature, bucket HAVING count(*) > 1
"""

ONTIME_BY_CATEGORY = """
SELECT feature, code, count(*) AS flights, sum(ontime)::BIGINT AS ontime,
    avg(ontime) AS frac_ontime, avg(dep_delay) AS mean_dep_delay
FROM (UNPIVOT modelvars ON carrier, origin, dest INTO NAME feature VALUE code)
WHERE ontime IN (0, 1) GROUP BY feature, code
"""
