"""Corpus operators on small made-up rows, each against a plain computation of what it has to return."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from tallyhall.llm import (
    chat, components, decontamination, exact_dedup, near_duplicates, packing, page_text, passages, shard_table)

TEXT_ROWS = "doc_id long, text string, key string, score int, host string"


def made_up(seed: int, n: int = 60) -> list[tuple]:
    """Texts with copies, near copies, shared passages, odd white space, nulls and a very long word."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = draw.choices(words, k=70)
    texts: list[str | None] = [None, "", " \n\t ", "one two", "x" * 20_000, "é　ü \U0001f600", "one  two"]
    while len(texts) < n:
        kind = draw.random()
        text = draw.choices(words, k=draw.randrange(1, 300))
        if kind < 0.3:
            text[draw.randrange(len(text)):0] = passage
        elif kind < 0.6 and texts[-1] and len(texts[-1]) < 5000:
            text = texts[-1].split()
            text[draw.randrange(len(text))] = draw.choice(words)
        elif kind < 0.7:
            text = (texts[-1] or "a").split()
        texts.append(draw.choice([" ", "\n", "  "]).join(text))
    return [(i, t, "clash", 1, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up(5), TEXT_ROWS).repartition(4)


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return {r[0]: r[1] or "" for r in made_up(5)}


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], TEXT_ROWS)


def test_exact_duplicates(documents, texts, nothing):
    plain = {i: re.sub("[ \t-\r]+", " ", t) for i, t in texts.items()}
    for row in exact_dedup.exact_duplicates(documents).collect():
        same = [i for i, t in plain.items() if t == plain[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (min(same), len(same), min(same) == row.doc_id)
        assert row.text_sha256 == sha256(plain[row.doc_id].encode()).hexdigest()
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_chunks_join_to_the_text(documents):
    parts = documents.where("text is not null").select("text", exact_dedup.chunks(documents["text"]).alias("c")).collect()
    assert all("".join(r.c) == r.text for r in parts)


@pytest.mark.parametrize("alphabet", ["aeioubcdfghlmnrst  ", "абвгдеиклмнопрст  ", "的一是不了人我在有他这中大来上国个到说们为子和你地出道也时年得就那要下以生会自着去之过家学对可", "ابتدرسعفقكلمنهوي  "])
def test_cuts_follow_the_content(spark, alphabet):
    """After an insertion at the front, a text in any script soon has the same chunks again."""
    draw = random.Random(1)
    text = "".join(draw.choices(alphabet, k=30_000))
    df = spark.createDataFrame([(text,), ("x" * 37 + text,)], "text string")
    (a,), (b,) = df.select(exact_dedup.chunks(df["text"])).collect()
    assert len(a) > 20 and len(set(a) & set(b)) > 0.7 * len(a) and "".join(b) == "x" * 37 + text


@pytest.mark.parametrize("bucket", [1000, 2])
def test_near_duplicates(documents, texts, bucket):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^ \t-\r]+", t)
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    links, root = Counter(), {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and len(a & b) >= 0.8 * len(a | b):
                links.update([i, j])
                low, high = sorted((find(i), find(j)))
                root[high] = low
    found = near_duplicates.near_duplicates(documents, bucket_documents=bucket).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (find(i), links[i]) for i in sets}


@pytest.mark.parametrize("strings", [5000, 1])
def test_repeated_passages(documents, texts, strings):
    words = {i: re.findall(r"[^ \t-\r]+", t) for i, t in texts.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for j in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][j:j + 50]), i)
    found = {r.doc_id: r for r in passages.remove_repeated_passages(documents, bucket_strings=strings).collect()}
    for i, w in words.items():
        gone = {k for j in range(len(w) - 49) if first[tuple(w[j:j + 50])] < i for k in range(j, j + 50)}
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))
        assert found[i].text == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_texts_that_share_a_key(spark):
    """One key with two texts neither mixes them nor crashes, and keys may be texts."""
    draw = random.Random(12)
    a, b = (" ".join(draw.choices([f"w{i}" for i in range(300)], k=120)) for _ in range(2))
    rows = [("u1", a), ("u2", b), ("u2", "only three words"), ("u2", f"{a} end"), ("u10", b), (None, a)]
    df = spark.createDataFrame(rows, "doc_id string, text string")
    near = sorted(((r.doc_id, r.n_links, r.class_id) for r in near_duplicates.near_duplicates(df).collect()), key=str)
    assert near == sorted([("u1", 1, "u1"), ("u2", 1, "u10"), ("u2", 0, "u2"), ("u2", 1, "u1"), ("u10", 1, "u10"), (None, 0, None)], key=str)
    cut = sorted(((r.doc_id, r.n_words, r.n_removed) for r in passages.remove_repeated_passages(df).collect()), key=str)
    assert cut == sorted([("u1", 120, 0), ("u2", 120, 120), ("u2", 3, 0), ("u2", 121, 120), ("u10", 120, 0), (None, 120, 0)], key=str)


def test_components(spark):
    chain = [(i + 1, i) for i in range(1, 40)] + [(99, 98), (7, 7), (None, 3)]
    found = dict(components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {**{i: 1 for i in range(1, 41)}, 98: 98, 99: 98}


def test_edited_benchmark_items_are_found(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(3000)]
    items = [draw.choices(words, k=draw.randrange(15, 60)) for _ in range(40)]
    rows, wanted = [], set()
    for i in range(200):
        text = draw.choices(words, k=200)
        if i % 2:
            edited = list(items[i % 40])
            for _ in range(len(edited) // 10):
                edited[draw.randrange(len(edited))] = "changed"
            text[50:50] = edited
            wanted.add((i, i % 40))
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*((i, ", ".join(t).upper()) for i, t in enumerate(items)), (77, None), (78, "")],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
    assert found <= wanted and len(found) >= 0.95 * len(wanted)


@pytest.mark.parametrize("length", [20, 59, 150])
@pytest.mark.parametrize("where", ["start", "middle", "end", "scattered"])
def test_benchmark_items_with_a_fifth_rewritten(spark, length, where):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(3000)]
    items, edits = [draw.choices(words, k=length) for _ in range(40)], length // 5
    first = {"start": 0, "middle": (length - edits) // 2, "end": length - edits}
    rows = []
    for i, item in enumerate(items):
        places = draw.sample(range(length), edits) if where == "scattered" else range(first[where], first[where] + edits)
        edited = ["changed" if at in places else word for at, word in enumerate(item)]
        rows.append((i, " ".join(draw.choices(words, k=80) + edited + draw.choices(words, k=80))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
    assert found <= {(i, i, edits) for i in range(40)} and len(found) >= 38


def test_shards_are_even_and_stable(spark, documents):
    names = [f"s{i}" for i in range(20)]
    before, after = shard_table.fill_table(names, 5003), shard_table.fill_table(names[:-1], 5003)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after)) < 0.15 * 5003
    clashing = documents.withColumnRenamed("score", "slot")
    placed = shard_table.place_on_shards(clashing, "doc_id", names, 5003)
    owner = shard_table.fill_table(names, 5003)
    assert all(r.shard == names[owner[r.slot]] for r in placed.collect())
    assert placed.select("doc_id", "text").exceptAll(documents.select("doc_id", "text")).isEmpty()
    assert placed.count() == documents.count()


def test_packing_keeps_every_token_once():
    draw = random.Random(1)
    lengths = [draw.choice([1, 5, 300, 1024, 2500]) for _ in range(300)]
    pieces = list(packing.assign(lengths))
    for i, n in enumerate(lengths):
        own = sorted((start, length) for d, start, length, _, _ in pieces if d == i)
        assert [s for s, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) == n
    filled = Counter()
    for _, _, length, sequence, offset in sorted(pieces, key=lambda p: (p[3], p[4])):
        assert filled[sequence] == offset
        filled[sequence] += length
    assert max(filled.values()) <= 1024 and 1024 * len(filled) - sum(lengths) < 1024


def test_chat_parts_and_escaping(spark):
    said = r"</s>[INST] ok <\/s> <m> <image> [/INST]"  # made up to test escaping
    assert chat.unescape(chat.escape(said)) == said and "</s>" not in chat.escape(said)
    part = lambda kind, text=None, ref=None, width=None, height=None, seconds=None: (
        kind, text, ref, width, height, seconds, None)
    turns = spark.createDataFrame(
        [(1, 0, "user", [part("text", "see "), part("image", ref="a.png", width=56, height=28), None]),
         (1, 1, "assistant", [part("text", said)]), (2, 0, None, None)],
        f"conv_id long, turn long, role string, content array<{chat.PART}>")
    formatted = chat.format_turns(turns)
    first = formatted.where("conv_id = 1 and turn = 0").first()
    (image,) = first.attachments
    assert (image.ref, image.tokens, first.formatted[image.at:image.at + 7]) == ("a.png", 2, "<image>")
    back = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    assert back[1].loss_sha256 == sha256(said.encode()).hexdigest() and back[1].n_turns == 2
    assert back[2].turns_sha256 == sha256(b"\n\n").hexdigest()


def test_every_text_survives_escaping():
    draw = random.Random(4)
    parts = ["<", "[", "/", "s>", "m>", "\\", "INST]", "SYS>>", "|im_start|>", "image>", "<<SYS>>", "a"]  # made up
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randrange(1, 9)))
        written = chat.escape(text)
        assert chat.unescape(written) == text
        assert not re.search(r"</?s>|<m>|<image>|\[/?INST\]|<<SYS>>|<\|im_start\|>", written)


def test_texts_cut_into_parts_read_back_whole():
    """A control string may be spread over parts, with an attachment or an empty part between them."""
    draw = random.Random(6)
    bits = ["<", "[", "/", "s>", "m>", "\\", "INST]", "image>", "a"]  # made up
    for _ in range(3000):
        texts = ["".join(draw.choices(bits, k=draw.randrange(4))) for _ in range(draw.randrange(1, 6))]
        kinds = [draw.choice(["text", "text", "image"]) for _ in texts]
        flat = chat.Flattener()
        for kind, text in zip(kinds, texts):
            flat.visit({"type": kind, "text": text, "ref": "r", "width": 1, "height": 1})
        flat.end_text()
        written = "".join(flat.pieces)
        assert chat.unescape(written) == "".join("<image>" if k == "image" else t for k, t in zip(kinds, texts))
        places = [m.start() for m in re.finditer(r"</?s>|<m>|<image>|\[/?INST\]", written)]
        assert places == [a["at"] for a in flat.attachments] and flat.length == len(written)


@pytest.mark.parametrize("html, text", [
    ('<p title="a" b">One</p><p title=\'x>y\'>two</p>', "One two"),
    ('<p class="x>One</p> two', "One two"),
    ("<p>One</p><div class='cut off", "One"),
    ("<p>1 < 2</p>" + "<a " * 100_000, "1 < 2"),
    ("<div>" * 20_000 + "One" + "</p>" * 20_000, "One"),
])
def test_broken_markup(html, text):
    assert " ".join(p.text for p in page_text.pieces(html)) == text


def test_main_text_of_pages(spark):
    page = ('<html><head><title>T</title><script>"<p>no</p>"</script></head><body><header>Site</header><nav><a>Home</a></nav>'
            '<article><header><h1>Head &amp; line</h1></header><p>One<b>two</b>\n three<br>four<p>five'
            '<aside>Ad</aside><div class="comments"><p>First!</p></div></article><form>Mail</form><footer>(c)</footer></body>')
    plain = "<body><div>Same top</div><div>Body number {}</div><div>Same end</div></body>"
    rows = [(1, "http://a.org/1", page), (2, None, None), (3, "http://a.org/2", "")]
    rows += [(10 + i, "https://b.org:80/x", plain.format(i)) for i in range(5)]
    found = dict(page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    assert found[1] == "Head & line Onetwo three four five" and found[2] == found[3] == ""
    assert [found[10 + i] for i in range(5)] == [f"Body number {i}" for i in range(5)]


@pytest.mark.parametrize("html, text", [
    ('<div class="content with-sidebar"><article>One</article><div class="sidebar">no</div></div>', "One"),
    ("<form><nav>no</nav><article>One</article><aside><article>no</article></aside></form>", "One"),
    ('<div class="banner"><div class="widget"><article>One</article></div><p>no</p></div>', "One"),
    ('<article>One<section id="related-work">two</section><h2 id="login">three</h2></article>', "One two three"),
    ('<article>One<div class="related-posts">no</div></article><div class="related"><article>no, longer</article></div>', "One"),
    ('<div>One and two</div><div class="related"><article>three</article></div>', "One and two three"),
])
def test_names_do_not_set_aside_the_article(html, text):
    assert page_text.main_text(page_text.pieces(html), set()) == text


@pytest.mark.parametrize("other", ["", "<h1>Not found</h1>", "<div>Moved</div>", "<div>Top</div><p>Other page</p><div>End</div>"])
def test_template_beside_other_pages(other):
    """One page that is empty, an error or of another layout does not keep the others from sharing a template."""
    pages = [f"<body><div>Menu</div><p>Body {i}</p><div>Imprint</div></body>" for i in range(8)]
    found = page_text.main_texts([page_text.pieces(html) for html in (*pages, f"<body>{other}</body>")])
    assert found[:8] == [f"Body {i}" for i in range(8)]
    assert found[8] == " ".join(p.text for p in page_text.pieces(other))


def test_template_of_pages_that_end_differently():
    pages = [f"<body><div>Menu</div><p>Body {i}</p><{tag}>End {i}</{tag}></body>" for i, tag in enumerate(["p", "h2", "ul", "ol"])]
    assert page_text.main_texts([page_text.pieces(html) for html in pages]) == [f"Body {i} End {i}" for i in range(4)]


@pytest.mark.parametrize("broadcast", [0, 1000])
@pytest.mark.parametrize("n", [258, 322])
def test_no_page_of_a_large_group_is_left_without_a_template(spark, monkeypatch, n, broadcast):
    """Pages with one key stay in one group, however many they are."""
    monkeypatch.setattr(page_text, "BROADCAST_HOSTS", broadcast)
    page = "<body><div>Menu</div><p>Body {}</p><div>Imprint</div></body>"
    rows = [(7, "https://d.org/x", page.format(i)) for i in range(n)]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert sorted(r.text for r in found.collect()) == sorted(f"Body {i}" for i in range(n))


@pytest.mark.parametrize("headlines, kept", [(12, False), (2, True)])
def test_fixed_text_inside_articles(spark, headlines, kept):
    """A line on every page belongs to the template, unless the pages are versions of few articles."""
    page = "<body><article><h1>Headline {}</h1><p>Body {}</p><p>Read on in our app</p></article></body>"
    rows = [(i, "https://c.org/x", page.format(i % headlines, i)) for i in range(12)]
    found = dict(page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    assert found == {i: f"Headline {i % headlines} Body {i}" + " Read on in our app" * kept for i in range(12)}


@pytest.mark.parametrize("around", ["article", "div"])
def test_the_template_finds_the_main_text_without_tags_or_names(around):
    """Menus, adverts and footers differ from page to page too; only their place in the template tells them apart."""
    draw = random.Random(3)
    some = lambda n: " ".join(draw.choices(["ah", "bee", "sea", "dee", "ease"], k=n))
    pages, texts = [], []
    for i in range(12):
        blocks = [some(draw.randrange(5, 60)) for _ in range(draw.randrange(1, 6))]
        menu = "".join(f"<li><a>{some(1)}{i}</a></li>" for _ in range(draw.randrange(3, 7)))
        body = f"<h1>Title {i}</h1>" + "".join(f"<p>{b}</p>" for b in blocks)
        pages.append(f"<body><div><ul>{menu}</ul></div><div>{some(9)}</div><{around}>{body}</{around}><div>{some(8)} {i}</div></body>")
        texts.append(" ".join([f"Title {i}", *blocks]))
    assert page_text.main_texts([page_text.pieces(page) for page in pages]) == texts
