"""Classes of long paths, and how many rounds they take."""

import random

from floe.llm import components


def test_a_long_path_takes_few_rounds(spark, monkeypatch):
    rounds, stage = [], components.stage
    monkeypatch.setattr(components, "stage", lambda df, name: (rounds.append(name), stage(df, name))[1])
    nodes = list(range(1000))
    random.Random(1).shuffle(nodes)
    links = [*zip(nodes, nodes[1:], strict=False), (2000, 2001), (2001, 2002), (3000, 3000)]
    got = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {n: 0 for n in nodes} | {2000: 2000, 2001: 2000, 2002: 2000, 3000: 3000}
    assert {x.node: x.label for x in got} == expected
    assert rounds.count("labels_ahead") <= 12


def test_no_links(spark):
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0
