"""Test that requests to a hot shard, queried by every block, are distributed across relay tasks."""

import pyarrow as pa
import pyarrow.compute as pc

from cardgauge.llm.blocks import ShardedTable, query_shards
from tests.comparing import collect_multiset


def test_hot_shard_requests_are_split_across_tasks(spark):
    def sum_uses(requests):
        if len(requests) > 150:
            raise MemoryError(f"{len(requests)} requests in one task")
        return pc.sum(requests["uses"])

    def build_replies(requests, total):
        return requests.select(["block", "shard"]).append_column(
            "total", pa.repeat(total, len(requests))
        )

    table = ShardedTable(
        answer=lambda requests: build_replies(requests, sum_uses(requests)),
        merge=lambda requests: pa.table({"uses": [sum_uses(requests)]}),
        pass_on=lambda requests, reply: build_replies(requests, reply["total"][0]),
        reply_layout="block long, shard int, total long",
    )
    blocks = spark.range(3000).selectExpr("id AS block", "1L AS uses")
    requests = blocks.selectExpr("*", "explode(array(0, int(1 + block % 50))) AS shard")
    expected = {
        (block, *reply): 1
        for block in range(3000)
        for reply in ((0, 3000), (1 + block % 50, 60))
    }
    assert (
        collect_multiset(query_shards(table, requests, n_blocks=3000, max_requests=100))
        == expected
    )
