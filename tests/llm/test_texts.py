"""Operators on single texts, against the tokenizer libraries and plain versions."""

import random
import re
import time

import numpy as np
import pytest

from tempest.llm import byte_bpe, decontamination, order_minhash, quality_rules, recompression, suffix_repeats, token_counts, training_order
from tempest.llm.hashing import texts_together
from tempest.llm.html_text import main_text, source_side

#: Made up for the tests: blanks, controls, marks, other scripts, special strings.
ODD_TEXTS = [None, "", " ", "a  b", " a \n b\n\n c ", "a<|endoftext|>b", "ΣΑΣ it's 12 3x", "\x1ca b\x1fc", "é ́ a\u0085d", "x" * 3000,
             "İstanbul ﬁ 한국어 日本語 🙂👍🏽", "a\0b \0 c", " 's 'll", "\t\t　c", "<unk> ▁a"]


def random_texts(n, words=("the", "The", "of,", "é", "a", "b", "12", "%%%"), most=60, seed=1):
    rng = random.Random(seed)
    return [rng.choice((" ", " ", "\n")).join(rng.choice(words) for _ in range(rng.randrange(most))) for _ in range(n)]


def test_token_counts_equal_the_library():
    from tokenizers import Tokenizer

    vocabulary = token_counts.word_bpe_vocabulary()
    counter, library = token_counts.TokenCounter(vocabulary), Tokenizer.from_str(vocabulary.decode())
    for text in ODD_TEXTS + random_texts(200):
        assert counter.count(text) == len(library.encode(text or "", add_special_tokens=False).ids), text


def test_byte_bpe_equals_the_library_and_decodes():
    import tiktoken

    bpe = byte_bpe.ByteBpe(byte_bpe.multilingual_vocabulary())
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(bpe.tokens)})
    texts = ODD_TEXTS + random_texts(200)
    for text, ids in zip(texts, bpe.encode_all(texts)):
        assert ids.tolist() == library.encode_ordinary(text or ""), text
        assert bpe.decode(ids) == (text or "").encode()


def test_repeated_windows_are_counted_with_the_first():
    assert quality_rules.repeated_window_words(b"a b c x a b c".split()) == 6
    assert quality_rules.repeated_window_words(b"a a a a".split()) == 4
    assert quality_rules.repeated_window_words(b"a b c a b".split()) == 0
    assert quality_rules.measure_text(None) == (0,) * 7
    assert quality_rules.measure_text("é # x\n\né # x\n")[:4] == (6, 6, 2, 1)


def test_benchmark_windows_are_all_found():
    items = [(i, t) for i, t in enumerate(random_texts(25, ["a", "b", "C"], 16, seed=5))]
    search = decontamination.BenchmarkSearch(items)
    words = [re.findall("[0-9a-z]+", t.lower()) for _, t in items]
    for text in random_texts(80, ["a", "b", "c", "d"], 50, seed=6) + [None, ""]:
        found = re.findall("[0-9a-z]+", text or "")
        hit, ids = set(), set()
        for item, w in enumerate(words):
            n = min(10, len(w))
            for i in range(len(w) - n + 1) if n else ():
                for at in range(len(found) - n + 1):
                    if found[at: at + n] == w[i: i + n]:
                        hit |= set(range(at, at + n))
                        ids.add(item)
        assert search.find(text) == (len(found), sorted(hit), sorted(ids))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        corner, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
    return row[-1]


def test_banded_alignment_counts_edits():
    rng = random.Random(2)
    for _ in range(500):
        a = [rng.randrange(3) for _ in range(rng.randrange(12))]
        b = [x for x in a if rng.random() < 0.8] if rng.random() < 0.5 else [rng.randrange(3) for _ in range(rng.randrange(12))]
        for most in (0, 1, 3, 6):
            assert order_minhash.aligned(np.array(a, np.uint64), np.array(b, np.uint64), most) == (edits(a, b) <= most)


def test_equal_passages_share_a_mark():
    rng = np.random.default_rng(4)
    for kinds in (2, 5, 1000):
        for _ in range(60):
            passage = rng.integers(0, kinds, 50)
            marks = []
            for _ in range(2):
                words = np.r_[rng.integers(0, kinds, rng.integers(60)), passage, rng.integers(0, kinds, rng.integers(60))]
                marks.append(set(recompression.marks(order_minhash.mix(words.astype(np.uint64)))[0].tolist()))
            assert marks[0] & marks[1]


def test_many_texts_are_marked_like_each_alone():
    texts = [None, "", " a  ", *random_texts(60, most=200), "x " * 120, *random_texts(60, most=60, seed=2), "b"]
    got, groups = [], 0
    for part, words, begin in texts_together(texts, at_once=2000):
        groups += 1
        name, first, last = recompression.marks(words)
        for i, text in enumerate(texts[part]):
            alone = order_minhash.named(text)
            assert words[begin[i]: begin[i + 1]].tolist() == [*alone.tolist(), 0]
            inside = (first >= begin[i]) & (first < begin[i + 1])
            if len(alone) >= recompression.WINDOW:
                want = recompression.marks(alone)
                assert [x.tolist() for x in want] == [name[inside].tolist(), (first[inside] - begin[i]).tolist(), (last[inside] - begin[i]).tolist()]
            got.append(text)
    assert got == texts and groups > 5


def test_prefix_ranks_sort_suffixes():
    rng = np.random.default_rng(3)
    for length in (8, 13, 20, 64):
        raw = rng.integers(97, 99, 600).astype(np.uint8)
        starts = np.arange(600 - length)
        prefixes = [raw[s: s + length].tobytes() for s in starts]
        order = {p: i for i, p in enumerate(sorted(set(prefixes)))}
        assert suffix_repeats.prefix_ranks(raw, starts, length).tolist() == [order[p] for p in prefixes]


@pytest.mark.parametrize("size", [1, 2, 3, 100, 1025])
def test_slots_are_a_permutation(size):
    got = training_order.slots(np.arange(size), size, key=5)
    assert sorted(got.tolist()) == list(range(size))
    assert size < 50 or got.tolist() != training_order.slots(np.arange(size), size, key=6).tolist()


def test_minimum_cut_costs_least():
    rng = random.Random(9)
    for _ in range(100):
        n = rng.randrange(1, 8)
        source, sink = ([rng.randrange(6) for _ in range(n)] for _ in range(2))
        links = [rng.randrange(4) for _ in range(n - 1)]

        def cost(side):
            return (sum(sink[i] if side[i] else source[i] for i in range(n)) + sum(c for i, c in enumerate(links) if side[i] != side[i + 1]))

        best = min(cost([m >> i & 1 for i in range(n)]) for m in range(1 << n))
        assert cost(source_side(source, sink, links)) == best


def test_main_text_leaves_boilerplate_out():
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body><header>Site</header><nav><a href=x>Home</a></nav>
    <div class="cookie-banner">We use cookies.</div><article><h1>A &amp; B</h1><p>One <b>two</b>
     three.<br>Four.<p>Five&nbsp;six.</p><form>Mail <input></form></article>
    <div id="comments"><p>Nice text, I liked it very much indeed.</p></div><aside>More</aside><footer>&copy; me</footer></body></html>"""
    assert main_text(page) == "A & B\nOne two three. Four.\nFive six."
    assert main_text("<p>A page without an article element still has a text of some length to return.</p>").startswith("A page")
    assert main_text(None) == main_text("") == main_text("<html></html>") == ""


@pytest.mark.parametrize("page", [
    "<body><form id=aspnetForm><nav><a href=x>Home</a></nav>{}<div id=comments><article>Nice text, thanks.</article></div></form></body>",
    "<body><header>Site</header><div class=content-sidebar-wrap>{}<div class=sidebar>More</div></div></body>",
    "<body><div>Hello there</div><div class='page has-sidebar'>{}</div><footer>Me</footer></body>",
    "<html><head><title>T</title><meta charset=utf-8><body>{}</body></html>",
    "<html><head><title>T</title>{}</html>",
])
def test_main_text_survives_what_wraps_it(page):
    text = " ".join(["A text that says what the page is about, and that a reader came for."] * 4)
    for element in ("<article><p>{}</p></article>", "<main><p>{}</p></main>", "<div><p>{}</p></div>"):
        if "Hello" not in page or "div" not in element:
            assert main_text(page.format(element.format(text))) == text


def test_articles_in_boilerplate_stay_out():
    text = " ".join(["A text that says what the page is about, and that a reader came for."] * 4)
    page = f"<div><p>{text}</p></div><div id=comments><article>I liked it.</article><article>So did I.</article></div>"
    assert main_text(page) == text
    assert main_text("<footer><p>All rights are reserved by the owner of this page, whoever that may be in the end.</p></footer>") == ""



def test_any_markup_is_read():
    """Random pieces of broken markup, made up for the test."""
    rng = random.Random(1)
    pieces = ["<![foo[ x ]]>", "a <![ b", "<![CDATA[ x > y ]]>", "<!x>", "<!", "<", ">", "</", "</p", "<p", "<p>", "<div class=ad>", "</div>", "<form>",
              "text", "<!--", "-->", "<?x", "&amp", "&#x;", "&#0;", "<script>", "</script>", "<a href='", '"', "<head>", "<article>", "</x>"]
    for _ in range(3000):
        main_text("".join(rng.choice(pieces) for _ in range(rng.randrange(30))))
    assert main_text("<article><p>One</p><![foo[ x ]]><p>Two</p></article>") == "One\nTwo"


@pytest.mark.parametrize("page", [
    "<p>Some words here and there</p><nav><a>x</a></nav>" * 8000,
    "<form>" * 2000 + "<p>Some words here and there</p>" * 8000,
    "<div>" * 20000 + "<p>text</p></x>" * 5000,
])
def test_long_and_deep_pages_take_time_in_proportion(page):
    began = time.process_time()
    main_text(page)
    assert time.process_time() - began < 5
