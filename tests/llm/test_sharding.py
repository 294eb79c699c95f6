from collections import Counter

from deedline.llm.sharding import interleaved_shards


def test_shards_are_equal_and_hold_the_mixture(spark):
    sources = ["hot"] * 700 + ["b"] * 200 + [None] * 95 + ["tiny"] * 5
    rows = spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")
    got = interleaved_shards(rows, 7).collect()
    assert sorted(x.doc_id for x in got) == list(range(1000))
    sizes = Counter(x.shard for x in got)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(x.slot for x in got if x.shard == shard) == list(range(n))
        mix = Counter(x.source for x in got if x.shard == shard)
        for source, total in Counter(sources).items():
            assert abs(mix[source] - total / 7) < 2
    again = interleaved_shards(rows.repartition(5), 7).collect()
    assert {x.doc_id: (x.shard, x.slot) for x in got} == {x.doc_id: (x.shard, x.slot) for x in again}
    assert [x.doc_id for x in sorted(got, key=lambda x: (x.shard, x.slot))] != list(range(1000))


def test_odd_tables(spark):
    names = ["total", "position", "row", "range", "place", "before", "draw", "key", "fraction"]
    twice = spark.createDataFrame([(1, "a", 5, *["x"] * 9)] * 3 + [(None, None, None, *["y"] * 9)], f"doc_id long, source string, shard int, {' string, '.join(names)} string")
    got = interleaved_shards(twice, 40)
    assert got.columns == ["doc_id", "source", *names, "shard", "slot"]
    assert {tuple(x[2:-2]) for x in got.collect()} == {("x",) * 9, ("y",) * 9}
    assert len({(x.shard, x.slot) for x in got.collect()}) == 4
    assert interleaved_shards(twice.limit(0), 3).count() == 0
