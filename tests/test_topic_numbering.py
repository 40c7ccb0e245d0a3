"""Topic row numbering scans for hot-key records only in the partitions that contain them."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keytide.functions.json_records import NUMBER, TEXT, JsonField
from keytide.operators.stretches import MIN_ROWS_CONF_KEY
from keytide.sources.codec import Codec, Format
from keytide.sources.stored_table import BatchId
from keytide.sources.topic_folder import TopicFolder
from tests.comparing import assert_rows, collect_rows

CODEC = Codec(
    ("depot", "product"),
    Format.json(
        JsonField("depot", "depot", TEXT), JsonField("product", "product", TEXT)
    ),
    Format.json(JsonField("quantity", "quantity", NUMBER)),
)


# A composite key with a null field is published as a null key, partitioned by its other field.
@pytest.mark.parametrize("depot, product", [("'d'", "'hot'"), ("string(id)", "NULL")])
def test_hot_key_aggregation_pushes_down_partition_filter(
    spark, configure, tmp_path, depot, product
):
    configure(MIN_ROWS_CONF_KEY, 50)
    configure("spark.sql.maxMetadataStringLength", 1000)
    topic = TopicFolder(spark, str(tmp_path), "topic", CODEC)
    log_df = spark.range(600).selectExpr(
        "id",
        f"if(id % 3 = 0, {depot}, 'd') AS depot",
        f"if(id % 3 = 0, {product}, nullif(string(id % 100), '1')) AS product",
        "if(id % 7 = 0, NULL, named_struct('quantity', double(id))) AS payload",
        "timestamp_seconds(id) AS record_ts",
    )
    for batch_number, batch_df in enumerate([log_df, log_df.limit(0), log_df]):
        topic.append(batch_df, ["id"], BatchId("test", batch_number))

    numbered_df = topic.read_numbered("place")
    row_number = F.row_number().over(
        Window.partitionBy("record_key").orderBy("record_offset")
    )
    assert_rows(
        numbered_df.select("record_key", "record_offset", "place"),
        collect_rows(topic.read().select("record_key", "record_offset", row_number)),
    )
    plan = numbered_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[Or\((EqualTo|In)\(topic_partition", plan)
