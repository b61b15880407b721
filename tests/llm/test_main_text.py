import random
import time

from sparktally.llm import main_text as mt

PAGE = (
    "<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t=\"</p>\";</script></head><body>"
    "<nav><ul><li><a href='/a'>menu {0}</a></li><li>x{0}</li></ul></nav><!-- ad --><div class=\"ad\">Buy {0}</div>"
    "<div class='box'>Always the same</div><article><h1>Title {0}</h1><p><b>First &amp; {0}<br><p>Second\n  part</p>{1}</article>"
    "<form>Sign {0}</form><div id='comments'><p>Nice {0}</p></div><footer>&copy; {0}</footer>"
)


def test_template_and_asides_go_and_content_stays(spark):
    rows = [(i, f"https://h.example/{i}", PAGE.format(i, "<ul><li>one<li>two</ul>" * (i % 2))) for i in range(6)]
    plain = "<div class='top'>Welcome</div><div><p>Story {0}</p><p>More {0}</p></div><div class='x'><a href='/'>all {0}</a></div>"
    rows += [(50 + i, f"https://plain.example/{i}", plain.format(i)) for i in range(4)]
    rows += [(90, None, None), (91, "", ""), (92, "http://solo.example", "<p>Only</p> text < here"), (93, "http://solo.example", "<a href='x'>link</a>")]
    got = {r["page_id"]: r for r in mt.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    for i in range(6):
        assert got[i]["text"] == f"Title {i}\nFirst & {i}\nSecond part" + "\none\ntwo" * (i % 2)
        assert got[i]["n_chars"] == len(got[i]["text"])
    assert [got[50 + i]["text"] for i in range(4)] == [f"Story {i}\nMore {i}" for i in range(4)]
    assert [got[k]["text"] for k in (90, 91, 92)] == ["", "", "Only\ntext < here"]
    empty = spark.createDataFrame([], "page_id bigint, url string, html string, host int, rules int")
    assert mt.extract_main_text(empty).count() == 0


def test_trees_align_in_order():
    a, _ = mt.parse("<div><h1>a</h1><p>b</p><ul><li>c</ul></div>")
    b, _ = mt.parse("<div><p>b</p><table></table><ul><li>c</ul></div>")
    pairs = mt.match_trees(a, b)
    labels = lambda tree: [n.partition(":")[2] for n in tree.split("|")]
    assert {labels(b)[y] for y in pairs} == {"", "div", "p", "ul", "li"}
    assert all(labels(a)[x] == labels(b)[y] for y, x in pairs.items())


def texts(spark, pages):
    rows = [(i, f"https://{host}/{i}", html) for i, (host, html) in enumerate(pages)]
    got = mt.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    return [r["text"] for r in sorted(got, key=lambda r: r["page_id"])]


def test_names_around_and_inside_an_article_do_not_drop_it(spark):
    layout = "<nav>Menu {0}</nav><div class='layout has-sidebar'><article><p>Story {0}</p></article><div class='sidebar'>Side {0}</div></div>"
    head = "<article><header class='entry-header'><h1>Head {0}</h1></header><p>Text {0}</p><div class='share'>Share {0}</div></article>"
    pages = [("layout.example", layout.format(i)) for i in range(3)] + [("head.example", head.format(i)) for i in range(3)]
    assert texts(spark, pages) == [f"Story {i}" for i in range(3)] + [f"Head {i}\nText {i}" for i in range(3)]


def test_copies_of_a_page_of_its_own_shape_keep_their_story(spark):
    copy = "<table><tr><td>Same story</td></tr></table>"
    pages = [("copies.example", f"<div>Foot</div><p>Story {i}</p>") for i in range(4)] + [("copies.example", copy)] * 2
    assert texts(spark, pages) == [f"Story {i}" for i in range(4)] + ["Same story"] * 2


def test_an_article_mark_adds_to_the_template_decision(spark):
    cards = "<div><p>Long story {0} in a plain part</p></div><div class='related'><article><a href='/'>Teaser {0}</a></article></div>"
    notice = "<article><p>Text {0}</p><div>All rights reserved</div></article>"
    pages = [("cards.example", cards.format(i)) for i in range(3)] + [("notice.example", notice.format(i)) for i in range(3)]
    assert texts(spark, pages) == [f"Long story {i} in a plain part" for i in range(3)] + [f"Text {i}" for i in range(3)]


def test_each_tree_of_a_host_is_one_row_with_its_own_rules(spark):
    shape = lambda i: "".join(f"<p>Part {i}.{k}</p>" if i >> k & 1 else f"<ul><li>Item {i}.{k}</ul>" for k in range(7))
    rows = [(f"https://many.example/{i}", f"<div>Foot</div>{shape(i)}") for i in range(128)]
    rules = mt.content_nodes(spark.createDataFrame(rows, "url string, html string")).collect()
    # Neighbours of one label share a node: 1 to 7 runs that start with either label.
    assert len(rules) == len({r["shape"] for r in rules}) == 14
    assert max(len(r["nodes"]) for r in rules) <= 7
    got = texts(spark, [("many.example", html) for _, html in rows])
    assert all("Foot" not in text and text.count(f" {i}.") == 7 for i, text in enumerate(got))


def test_quotes_outside_of_values_open_none(spark):
    pages = ["<p title=Bob's>Story</p><p>It isn't here</p>", "<p title = \"a > b\" x='>'>Story</p><p data-a=b\">more", "<p " + "a= " * 5000 + "Story"]
    texts = mt.extract_main_text(spark.createDataFrame(list(enumerate(pages)), "page_id bigint, html string").selectExpr("page_id", "'' url", "html"))
    got = {r["page_id"]: r["text"] for r in texts.collect()}
    assert got[0] == "Story\nIt isn't here" and got[1] == "Story\nmore" and 2 in got


def matched_nodes(a, b):
    """Size of the largest match by plain recursion over all pairs of nodes."""
    read = lambda tree: [(int(p), label) for p, _, label in (n.partition(":") for n in tree.split("|"))]
    (xs, ys) = read(a), read(b)

    def size(x, y):
        if xs[x][1] != ys[y][1]:
            return 0
        below_x, below_y = ([k for k, (p, _) in enumerate(t) if p == n] for t, n in ((xs, x), (ys, y)))
        best = {}
        for i in range(len(below_x) + 1):
            for j in range(len(below_y) + 1):
                best[i, j] = max(best[i - 1, j], best[i, j - 1], best[i - 1, j - 1] + size(below_x[i - 1], below_y[j - 1])) if i and j else 0
        return 1 + best[len(below_x), len(below_y)]

    return size(0, 0)


def test_matches_are_as_large_as_by_brute_force():
    draw = random.Random(5)
    for _ in range(300):
        trees = []
        for _ in range(2):
            # Numbered in order of appearance: a node's parent is one of those still open.
            nodes, open_ = ["-1:"], [0]
            for k in range(1, draw.randint(2, 14)):
                del open_[draw.randint(1, len(open_)) :]
                nodes.append(f"{open_[-1]}:{draw.choice('abc')}")
                open_.append(k)
            trees.append("|".join(nodes))
        pairs = mt.match_trees(*trees)
        assert len(pairs) == len(set(pairs.values())) == matched_nodes(*trees)
        (a, b) = ([n.split(":") for n in t.split("|")] for t in trees)
        for y, x in pairs.items():
            assert a[x][1] == b[y][1] and (not y or pairs[int(b[y][0])] == int(a[x][0]))
        assert [pairs[y] for y in sorted(pairs)] == sorted(pairs.values())


def test_long_pages_of_unlike_blocks_align_in_seconds():
    blocks = ["<h2>a</h2>", "<p>b</p>", "<ul><li>c</ul>", "<div><p>d</div>"]
    page = lambda seed: mt.parse("".join(random.Random(seed).choices(blocks, k=20_000)))[0]
    start = time.monotonic()
    assert len(mt.match_trees(page(1), page(2))) > 10_000
    assert time.monotonic() - start < 60


def test_changing_adverts_without_names_go_even_where_they_outweigh_the_story(spark):
    page = "<div><ul><li><a href='/'>Menu {0}</a></ul></div><div id='a'>Buy {0} {1}</div><section><h1>Head {0}</h1><p>{2}</p></section><table><tr><td>Offer {0}</table>"
    pages = [("unnamed.example", page.format(i, "now " * (3 + 20 * (i == 0)), "Short" if i == 0 else f"Story {i} " * 40)) for i in range(6)]
    got = texts(spark, pages)
    assert got == ["Head 0\nShort"] + [f"Head {i}\n{f'Story {i} ' * 40}".strip() for i in range(1, 6)]
    # A page of another shape, without that part, keeps its text.
    assert texts(spark, [*pages, ("unnamed.example", "<pre>Only text</pre>")])[-1] == "Only text"
