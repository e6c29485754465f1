"""Vectors against brute force; pages and chats against hand-made ones."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm import chat, embedding_dedup, extraction, forest
from ledgerline.llm.tables import CONVERSATIONS, EMBEDDINGS, PAGES


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors with copies, near copies, and rows that count for nothing."""
    rng = np.random.default_rng(5)
    points = rng.standard_normal((500, 16))
    points[100:160] = points[100] + 0.05 * rng.standard_normal((60, 16))
    points[200:220] = points[200]
    points[300] = 2 * points[301]
    rows = [(i, [float(x) for x in p], i % 3 if i < 90 else 1) for i, p in enumerate(points)]
    rows += [(500, None, 1), (501, [0.0] * 16, 1), (502, [float("nan")] * 16, 1), (503, [float("inf")] * 16, 1),
             (504, [1.0], 1), (505, rows[0][1], None), (506, [None] * 16, 1), rows[7]]
    return spark.createDataFrame(rows, EMBEDDINGS)


def _matrix(vectors):
    rows = {r.vec_id: r for r in vectors.collect()}
    good = [i for i, r in rows.items() if i < 500 or i == 505]
    return good, np.array([rows[i].embedding for i in good], float), [rows[i].label for i in good]


@pytest.mark.parametrize("shard", [6000, 150])
def test_vector_groups_equal_brute_force(vectors, shard):
    ids, points, labels = _matrix(vectors)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    linked = (unit @ unit.T >= 0.93 - 1e-12) & same
    np.fill_diagonal(linked, False)
    group = np.array(ids)
    for _ in range(20):
        group = np.minimum(group, np.where(linked, group[None], 10_000).min(1))
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(vectors, shard=shard).collect()}
    assert len(found) == 507
    assert [found[i].n_links for i in ids] == linked.sum(1).tolist()
    assert [found[i].component_id for i in ids] == group.tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in (500, 501, 502, 503, 504, 505, 506))


def test_only_vectors_of_equal_length_are_compared(spark):
    rows = [(i, [1.0, 2.0, 3.0], 1) for i in range(4)] + [(10, [1.0, 2.0], 1), (11, [2.0, 4.0], 1), (12, [1.0, 2.0], 2), (13, [], 1), (14, [], 1)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, EMBEDDINGS)).collect()}
    assert found == {i: (3, 0) for i in range(4)} | {10: (1, 10), 11: (1, 10), 12: (0, 12), 13: (0, 13), 14: (0, 14)}


def test_nearest_vectors_equal_brute_force(vectors):
    ids, points, _ = _matrix(vectors)
    found = forest.nearest(vectors, "vec_id % 20 = 0", k=10, leaf=60).collect()
    hits = 0
    for query in (i for i in ids if i % 20 == 0):
        rows = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, 11)) and query not in {r.vec_id for r in rows}
        assert [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)
        scores = points @ points[ids.index(query)]
        assert all(r.score == pytest.approx(scores[ids.index(r.vec_id)], abs=1e-12) for r in rows)
        scores[ids.index(query)] = -np.inf
        hits += sum(r.score >= np.sort(scores)[-10] - 1e-12 for r in rows)
    assert hits >= 0.9 * 10 * len({r.query_id for r in found})


def test_equal_scores_go_to_smaller_ids(spark):
    """Four hundred different vectors, forty of each score."""
    rows = [(i, [float(i // 40), float(i + 1), 1.0], 0) for i in range(400)] + [(1000, [1.0, 0.0, 0.0], 0)]
    found = forest.nearest(spark.createDataFrame(rows, EMBEDDINGS).repartition(5), "vec_id = 1000", k=50).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [*range(360, 400), *range(320, 330)]


def test_empty_vector_tables(spark):
    none = spark.createDataFrame([], EMBEDDINGS)
    assert embedding_dedup.near_duplicates(none).count() == 0
    assert forest.nearest(none, "true").count() == 0


ARTICLE = "<h1>Tall &amp; short</h1><p>First,   with <b>bold</b> words.<br>More.<p>Second &lt;one&gt;.</p>"
TEXT = "Tall & short\nFirst, with bold words. More.\nSecond <one>."


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain text", "plain text"), ("<p>never closed <a href='", "never closed"),
    (f"<header>Site</header><nav><ul><li>Home</ul></nav><script>if (a</b) '</p>'</script><article>{ARTICLE}</article>"
     "<section id=comments><p>I disagree, strongly. With all of it.</p></section><footer>&copy; 2020</footer>", TEXT),
    (f"<div class='cookie-notice'>We use cookies, as you know.</div><main>{ARTICLE}<form>Mail<input></form></main>", TEXT),
    ("<div><a href=1>One</a> <a href=2>Two</a></div><div class=story><h2>Title</h2><div>A long first paragraph, with commas, "
     "and an end.</div><div>Another long paragraph, too, with more to say.</div></div><div class='sidebar'>Ad</div>",
     "Title\nA long first paragraph, with commas, and an end.\nAnother long paragraph, too, with more to say."),
])
def test_pages_give_their_article(page, text):
    assert extraction.main_text(page) == text


@pytest.mark.parametrize("mark", ["</>", "</ p>", "</3 hearts>"])
def test_text_after_a_nameless_closing_tag_stays(mark):
    assert extraction.main_text(f"<article><p>One, {mark}two.</p><p>Three, four.</p></article>") == "One, two.\nThree, four."


def test_paths_choose_the_text_inside_article_elements():
    first, second = ("A long first part, with commas, clauses, and an end. " * 4).strip(), ("The second part, too, says a lot, slowly. " * 5).strip()
    links = "".join(f"<li><a href={i}>Story {i}</a></li>" for i in range(6))
    teasers = "".join(f"<div><h3><a href={i}>Other {i}</a></h3><span>Soon more</span></div>" for i in range(4))
    page = f"<main><ul>{links}</ul><h1>Title</h1><p>{first}</p><ol><li>Short item</ol><p>{second}</p>{teasers}</main>"
    assert extraction.main_text(page) == f"Title\n{first}\nShort item\n{second}"
    parts = f"<article><h2>One</h2><p>{first}</p></article><article><h2>Two</h2><p>{second}</p></article>"
    assert extraction.main_text(parts) == f"One\n{first}\nTwo\n{second}"


PROSE = ["The lake lay still, and nobody spoke; the boats had gone out early.", "By noon the wind rose, from the west as always, and the first sails came back.",
         "Nothing was caught that day, they said, but everyone was home before dark."]
BODY = "".join(f"<p>{line}</p>" for line in PROSE)


@pytest.mark.parametrize("page", [
    f'<div class="layout with-sidebar"><article><h1>The lake</h1>{BODY}</article><div class="sidebar"><p>Read more of this, today.</p></div></div>',
    f'<div id="page" class="has-sidebar"><div><h1>The lake</h1>{BODY}</div><div class="sidebar"><a href="/">More, much more, of this</a></div></div>',
    f'<div class="post"><div class="post-header"><h1>The lake</h1></div><div class="post-body">{BODY}</div></div><div class="footer">About us.</div>',
    f'<article><h1>The lake</h1>{BODY}</article><div><h3>Said by readers</h3><p>I was there, and it rained, all day, believe me.</p><p>So was I, twice.</p></div>',
    f'<div class="menu-open"><nav><a href="/">Home</a></nav><main><h1>The lake</h1>{BODY}</main></div>',
])
def test_class_names_around_an_article_dont_hide_it(page):
    """Made-up pages whose wrappers are named after something beside the article."""
    assert extraction.main_text(f"<html><body>{page}</body></html>") == "\n".join(["The lake", *PROSE])


def test_page_rows_stay(spark):
    rows = [(1, "u", f"<article>{ARTICLE}</article>"), (1, "u", f"<article>{ARTICLE}</article>"), (None, None, None)]
    found = extraction.extract(spark.createDataFrame(rows, PAGES)).collect()
    assert sorted((r.text, r.n_chars) for r in found) == [("", 0), (TEXT, len(TEXT)), (TEXT, len(TEXT))]


def test_chat_roles_are_recovered(spark):
    # Chat turns made up for the test.
    rows = [(1, 0, "system", "You are a helpful guide."), (1, 1, None, "Where is the lake?"), (1, 2, None, "Here is the way: go north."),
            (1, 3, "Human", "Thanks"), (1, 3, "Human", "Thanks"), (2, 0, None, "User: How old is it?\nAssistant: Ten years.\nOr more."),
            (3, None, "robot", None), (None, 1, "user", "hi")]
    found = chat.format_chats(spark.createDataFrame(rows, CONVERSATIONS)).collect()
    turns = {(r.conv_id, r.turn, r.part): (r.role, r.text) for r in found}
    assert len(turns) == len(found) == 8
    assert [turns[1, t, 0][0] for t in range(4)] == ["system", "user", "assistant", "user"]
    assert turns[2, 0, 0] == ("user", "How old is it?") and turns[2, 0, 1] == ("assistant", "Ten years.\nOr more.")
    assert next(r.rendered for r in found if r.conv_id == 1 and r.turn == 3) == "<|user|>\nThanks\n<|end|>\n"
    assert chat.format_chats(spark.createDataFrame([], CONVERSATIONS)).count() == 0


def test_text_that_looks_like_markers_stays(spark):
    # Chat turns made up for the test.
    note = "a: int\nContext: the lake\nModel: XR-20\nAnswer: 42"
    rows = [(1, 0, "user", "Describe it."), (1, 1, "assistant", note), (1, 2, "user", "Go on."), (1, 3, "assistant", "Question: what is next?"),
            (2, 0, "user", "User: Hello.\nAssistant: Good day.\nUser: Bye."), (3, 0, None, "Q: Who?\nA: Nobody.")]
    found = chat.format_chats(spark.createDataFrame(rows, CONVERSATIONS)).orderBy("conv_id", "turn", "part").collect()
    assert [(r.role, r.text) for r in found if r.conv_id == 1] == [(role, text) for _, _, role, text in rows[:4]]
    assert [(r.role, r.text) for r in found if r.conv_id == 2] == [("user", "Hello."), ("assistant", "Good day."), ("user", "Bye.")]
    assert [(r.role, r.text) for r in found if r.conv_id == 3] == [("user", "Who?"), ("assistant", "Nobody.")]
