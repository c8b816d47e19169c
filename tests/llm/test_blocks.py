import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.arrays import mix64
from footfall.llm.blocks import BLOCK_SCHEMA, assign_shards, plan_shards, unpack_blocks
from tests.llm.corpus import make_documents_df


@pytest.mark.parametrize(("fan_out", "hops"), [(1000, 1), (30, 2), (9, 3)])
def test_routes_every_record_to_its_shard_with_bounded_fan_out(
    spark, monkeypatch, fan_out, hops
):
    monkeypatch.setattr("footfall.llm.blocks.FAN_OUT", fan_out)
    shards = plan_shards(make_documents_df(spark, ["x" * 5000]), shard_bytes=10)
    numbers = np.arange(3000, dtype=np.uint64)
    records = np.vstack([numbers, numbers**5])
    batches = [
        shards.send(mix64(chunk[0]), chunk) for chunk in np.hsplit(records, [3, 1000])
    ]
    assert len(shards.spans) == hops and max(map(len, batches)) <= fan_out

    def unpack_records(blocks: pa.Table) -> pa.Table:
        number, power = unpack_blocks(blocks["block"]).astype(np.int64)
        return pa.table(
            {
                "number": number,
                "power": power,
                "shard": np.full(len(number), blocks["shard"][0].as_py()),
            }
        )

    sent = spark.createDataFrame(pa.Table.from_batches(batches), BLOCK_SCHEMA)
    received = shards.receive(sent).applyInArrow(
        unpack_records, "number long, power long, shard long"
    )
    assert sorted(received.collect()) == list(
        zip(*records, assign_shards(mix64(numbers), shards.count))
    )
