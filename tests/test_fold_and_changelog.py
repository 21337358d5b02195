"""Ordered folds and running totals agree with the reduce, hot names included."""

from __future__ import annotations

from pyspark.sql import functions as F

from keytally.operators import changelog, reduce

from compare import mismatches, spark_rows


def records(spark, n=3000):
    """A third of the rows on one name, the rest spread; prices with cents."""
    rows = spark.range(n).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, F.col("id").cast("string")).alias("id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 11 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("n"), (F.col("id") % 97).cast("string"))).alias("name"),
        ((F.col("id") * 37 % 1000) / 100.0 - 2).alias("price"),
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.lit("RUR")).alias("currency"),
        (1000 - F.col("id") % 13).alias("timestamp"),
    )
    return rows.repartition(7)


def test_fold_matches_reduce_with_hot_key(spark):
    df = records(spark)
    want = spark_rows(reduce.reduce_purchases(df))
    assert not mismatches(spark_rows(reduce.fold_by_key(df)), want)
    # small buckets: the hot name is folded in many pieces on many tasks
    assert not mismatches(spark_rows(reduce.fold_by_key(df, combine=reduce.purchase_reducer, bucket_size=7)), want)
    # one bucket per group as well: three levels of partials
    original = reduce.FOLD_BUCKETS_PER_GROUP
    reduce.FOLD_BUCKETS_PER_GROUP = 3
    try:
        assert not mismatches(spark_rows(reduce.fold_by_key(df, combine=reduce.purchase_reducer, bucket_size=5)), want)
    finally:
        reduce.FOLD_BUCKETS_PER_GROUP = original


def test_fold_without_associativity(spark):
    df = records(spark, 500)
    folded = reduce.fold_by_key(df)
    assert not mismatches(spark_rows(folded), spark_rows(reduce.reduce_purchases(df)))


def test_running_totals_match_brute_force(spark):
    df = records(spark, 2000)
    got = spark_rows(changelog.running_totals(df, bucket_size=16, buckets_per_group=4))
    rows = sorted((r.seq, r.id, r.name, r.price, r.currency, r.timestamp) for r in df.collect() if r.name is not None)
    state, want = {}, []
    for seq, id_, name, price, currency, ts in rows:
        first = state.setdefault(name, [id_, currency, 0.0])
        first[2] += price
        want.append((seq, first[0], name, first[2], first[1], ts))
    assert not mismatches(got, want)


def test_running_totals_count_records_without_position_first_and_list_them_never(spark):
    first = [(None, "x", "a", 1.0, "RUR", 5), (0, None, "a", 2.0, None, 6), (1, "y", None, 4.0, "RUR", 7)]
    rows = [*first, (40, "z", "a", 8.0, "USD", 3), (40, "z", "", 8.0, "USD", 3)]
    df = spark.createDataFrame(rows, "seq long, id string, name string, price double, currency string, timestamp long")
    want = [(0, "x", "a", 3.0, "RUR", 6), (40, "x", "a", 11.0, "RUR", 3), (40, "z", "", 8.0, "USD", 3)]
    assert not mismatches(spark_rows(changelog.running_totals(df, bucket_size=4, buckets_per_group=2)), want)
    assert spark_rows(changelog.running_totals(df.limit(0))) == []


def test_last_running_row_equals_reduce(spark):
    df = records(spark, 1500)
    running = changelog.running_totals(df, bucket_size=50)
    last = running.groupBy("name").agg(
        F.max_by(F.struct("id", "price", "currency", "timestamp"), "seq").alias("v")
    ).select("v.id", "name", "v.price", "v.currency", "v.timestamp")
    assert not mismatches(spark_rows(last), spark_rows(reduce.reduce_purchases(df)))


def test_merge_increment_equals_reduce_over_everything(spark):
    df = records(spark, 1200)
    early, late = df.where("seq < 700"), df.where("seq >= 700")
    merged = reduce.merge_increment(reduce.reduce_purchases(early), late)
    assert not mismatches(spark_rows(merged), spark_rows(reduce.reduce_purchases(df)))


def test_any_reducer_is_exact_by_default(spark):
    """A count kept in ``price`` over many blocks of log positions; its
    accumulators are no records, so they need a function of their own."""
    rows = spark.range(3_000).selectExpr(
        "id * 200 AS seq", "'x' AS id", "'a' AS name", "1.0D AS price", "'RUR' AS currency", "id AS timestamp"
    )
    count = lambda acc, nxt: {**acc, "price": acc["price"] + 1}
    add = lambda acc, nxt: {**acc, "price": acc["price"] + nxt["price"]}
    assert [r.price for r in reduce.fold_by_key(rows, count).collect()] == [3_000]
    assert [r.price for r in reduce.fold_by_key(rows, count, combine=add).collect()] == [3_000]
