"""Held-out accuracy on sample pages, and odd markup."""

import pytest

from floe.llm import page_text

SCHEMA = "page_id long, html string, text string"


@pytest.fixture(scope="module")
def model():
    return page_text.trained_on_samples(250)


def test_held_out_pages(model):
    right = total = 0
    for html, main in page_text.sample_pages(150, seed=77):
        blocks = page_text.page_blocks(html)
        for b, y in zip(blocks, model.decode(blocks), strict=True):
            right += y == (b.text in main)
            total += 1
    assert right / total > 0.97


def test_blocks_of_broken_markup():
    html = '<p><b>One<br>two &amp;&nbsp;3<p>four<ul><li>a<li>b</ul></div><script>var t="</p>";</script>tail<style>p{}</style>'
    assert [b.text for b in page_text.page_blocks(html)] == ["One two & 3", "four", "a", "b", "tail"]


@pytest.mark.parametrize("start", ["<body>", "<body class=a>", "", "<p>", "<a href=x>", "</head><body>", "<template><p>no</template><body>", "<head><body>"])
def test_head_without_end_tag(start):
    html = f"<html><head><meta charset=utf-8><title>Name</title><style>p{{}}</style>\n<script>var t;</script>{start}One<p>two</html>"
    assert [b.text for b in page_text.page_blocks(html)] == ["One", "two"]


def test_deep_blocks_keep_the_marks_of_all_ancestors():
    html = "<nav class=menu><div>" + "<div><span>" * 40 + "deep" + "</span></div>" * 40 + "</div>after</nav><p>out"
    deep, after, out = ({f for f in b.features if f.startswith(("in:", "name:"))} for b in page_text.page_blocks(html))
    assert (deep, after, out) == ({"in:nav", "name:menu", "in:div"}, {"in:nav", "name:menu"}, {"in:p"})


def test_best_labels_beat_all_others():
    blocks = [page_text.Block("x", [f]) for f in "abcab"]
    model = page_text.ChainField({"a": 1.0, "b": -0.4, "c": -0.9}, [[0.3, -0.5], [-0.2, 0.4]])

    def value(labels):
        return sum(s * y for s, y in zip(model.scores(blocks), labels, strict=True)) + sum(
            model.change[x][y] for x, y in zip(labels, labels[1:], strict=False))
    every = [[n >> i & 1 for i in range(5)] for n in range(32)]
    assert value(model.decode(blocks)) == pytest.approx(max(map(value, every)))


def test_odd_rows(spark, model):
    page = ('<html><body><nav><ul><li><a href="/">Home</a></li></ul></nav><article><h1>Title</h1><p>First  part\nof it.</p><p>Second.</p></article>'
            "<footer>&copy; site</footer></body></html>")
    rows = [(1, page, "x"), (1, page, "x"), (2, None, None), (None, "", None), (3, "<" * 5000, None), (4, "<div>" * 3000 + "deep", None)]
    got = page_text.extract_main_text(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert len(got) == len(rows)
    assert [r.text for r in got if r.row.page_id == 1] == ["Title\n\nFirst part of it.\n\nSecond."] * 2
    assert [r.text for r in got if r.row.page_id in (2, None)] == ["", ""]
    assert page_text.extract_main_text(spark.createDataFrame([], SCHEMA), model).count() == 0
