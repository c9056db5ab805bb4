"""Sale lines kept in buckets: what counts, and how much a batch reads."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.streaming.line_store import LineStore

SCHEMA = (
    "transaction_id string, source string, origin string, position bigint, _rank int, _at timestamp_ntz, _rid bigint, "
    "transaction_timestamp string, store_id string, customer_id string, product_id string, quantity int, "
    "unit_price decimal(10,2), discount_pct decimal(7,4), total_amount decimal(12,2), payment_method string, "
    "sales_channel string, file_batch bigint"
)


def _lines(spark, rows):
    """Made-up lines of (id, file, position, batch of the upload or None)."""
    full = [(i, "batch", f, p, 0 if b is None else 2, None, None, *[None] * 10, b) for i, f, p, b in rows]
    return spark.createDataFrame(full, SCHEMA)


def test_store_keeps_the_first_line_of_each_id(spark, tmp_path):
    store = LineStore(spark, str(tmp_path), buckets=2, merged_after=2)
    best: dict = {}
    ids = ["a", "b", "c", "d", None]
    for batch in range(5):
        rows = [(i, f"f{9 - batch if k % 2 else batch}", k, None) for k, i in enumerate(ids)] + [("a", "up", 1, batch)]
        new = _lines(spark, rows)
        exists = batch > 0
        store.open(batch, exists)
        folders = store.folders([0, 1], batch, exists)
        assert all(len(batches) <= 2 for batches in folders.values())
        current = store.read(folders, new).unionByName(new)
        store.add(new, current, folders, batch)
        for i, f, p, upload in rows:
            if upload is None:
                best[i] = min(best.get(i, (f, p)), (f, p))
        kept = current.where("file_batch is null").groupBy("transaction_id").agg(F.min(F.struct("origin", "position")).alias("first"))
        assert {r[0]: tuple(r[1]) for r in kept.collect()} == best
        # Lines of uploads all stay; which of them count is for the reader to tell.
        assert current.where("file_batch is not null").count() == batch + 1


def test_a_store_keeps_its_number_of_buckets(spark, tmp_path):
    new = _lines(spark, [("a", "f", 1, None)])
    LineStore(spark, str(tmp_path), buckets=3).add(new, new, {}, 0)
    later = LineStore(spark, str(tmp_path), buckets=50)
    later.open(1, True)
    assert later.buckets == 3
    assert later.folders([], 1, True) == {}
