"""Joins go by the size that tables really have, not by that of the input they were computed from."""

import random
import string

from kwatera.operators.similarity import near_duplicate_pairs


def sent_to_every_task(df) -> str:
    """The parts of a physical plan that lie below a broadcast."""
    out, depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        at = len(line) - len(line.lstrip(" :+-"))
        if depth is not None and at <= depth:
            depth = None
        if depth is None and "BroadcastExchange" in line:
            depth = at
        if depth is not None:
            out.append(line)
    return "\n".join(out)


def test_shingle_sets_larger_than_their_texts_are_not_sent_to_every_task(spark, tmp_path):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(string.ascii_lowercase + string.digits + "ąćęłńóśźż", k=2000)) for _ in range(200)]
    rows = [(i, t) for i, t in enumerate([*texts, texts[7], texts[8] + " zz"])]
    spark.createDataFrame(rows, "id long, text string").coalesce(1).write.parquet(f"{tmp_path}/texts")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "700k")
        pairs = near_duplicate_pairs(spark.read.parquet(f"{tmp_path}/texts"), "id", "text")
        assert "shingles" not in sent_to_every_task(pairs)
        assert {(r.id_a, r.id_b, r.similarity > 0.99) for r in pairs.collect()} == {(7, 200, True), (8, 201, True)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
