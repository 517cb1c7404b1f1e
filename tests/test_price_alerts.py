"""Price drops over micro-batches: the last price carries over, and a replayed batch repeats and loses nothing."""

import json
from datetime import datetime, timedelta, timezone

from kwatera.streaming import prices

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def test_drops_across_batches_and_replays(spark, tmp_path):
    # Offers made up for the test: (offer, price) in order of landing.
    batches = [[(1, 500), (2, 300), (1, 450)], [(2, 290), (1, None), (3, 100)], [(1, 400), (2, 280), (2, 285), (3, 90)]]
    drops, state = str(tmp_path / "drops"), str(tmp_path / "last_prices")
    spark.createDataFrame([], prices.DROP_SCHEMA).write.parquet(drops)
    for n, landings in enumerate(batches):
        doc = lambda i, p: json.dumps({"id": i, "totalPrice": {"value": p}})
        rows = [(f"{n}/{k}", doc(i, p), T0 + timedelta(days=n, hours=k)) for k, (i, p) in enumerate(landings)]
        batch = spark.createDataFrame(rows, "path string, doc string, landed_at timestamp")
        for _ in range(2):  # every batch is replayed, as after a failure
            prices.apply_price_batch(batch, n, drops, state)
    got = {(r.path, r.offer_id, r.old_price, r.new_price) for r in spark.read.parquet(drops).collect()}
    assert got == {("0/2", 1, 500, 450), ("1/0", 2, 300, 290), ("2/1", 2, 290, 280), ("2/3", 3, 100, 90)}
    assert spark.read.parquet(drops).count() == len(got)
