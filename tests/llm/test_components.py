from fuelcast.llm.components import are_stars, components


def test_every_node_gets_the_smallest_of_its_component(spark):
    chain = [(k, k + 1) for k in range(100, 140)]
    star = [(7, k) for k in range(1, 20) if k != 7]
    ring = [(200, 203), (203, 201), (201, 202), (202, 200)]
    links = spark.createDataFrame([*chain, *star, *ring, (300, 301), (301, 300), (400, 400)], "a bigint, b bigint")
    want = {k: 100 for k in range(100, 141)} | {k: 1 for k in range(1, 20)} | {k: 200 for k in range(200, 204)} | {300: 300, 301: 300}
    got = components(links).collect()
    assert len(got) == len(want) and {r["node"]: r["root"] for r in got} == want


def test_no_links_have_no_nodes(spark):
    assert components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []


def test_search_ends_once_all_links_lead_to_a_root(spark):
    def ended(*links):
        return are_stars(spark.createDataFrame(list(links), "a bigint, b bigint"))

    assert ended((2, 1), (3, 1), (5, 4))
    assert not ended((2, 1), (3, 2))
    assert not ended((3, 1), (3, 2))
