import random

from carelake.llm.components import connected_components


def test_chains_stars_and_loops(spark):
    rng = random.Random(3)
    ids = list(range(100, 160))
    rng.shuffle(ids)
    links = [*zip(ids, ids[1:]), *((5, i) for i in range(10, 40)), (39, 3), (3, 3), (900, 800), (800, 900), (77, 77)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(ids, 100), **dict.fromkeys([3, 5, *range(10, 40)], 3), 800: 800, 900: 800}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
