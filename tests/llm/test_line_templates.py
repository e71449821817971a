import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerlens.llm.line_templates import drop_recurring_lines
from tests.llm.odd_texts import ODD, documents


def prose(rng, words=12):
    return " ".join(f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(words))


def test_recurring_templates_go_and_other_lines_stay(spark):
    rng = random.Random(5)
    names = ["ann", "bob", "cyd", "dee", "eli", "fay", "gus", "hal"]
    templates = [
        lambda i: "All rights reserved.",
        lambda i: f"Page {i} of {i + 9} printed on day {i * 3}",
        lambda i: f"This page was last edited by {names[i % 8]} and checked by the editors",
    ]
    texts, want = list(ODD), list(ODD)
    for i in range(40):
        lines = [prose(rng) for _ in range(6)]
        boilerplate = templates[i % 3](i)
        at = rng.randrange(7)
        texts.append("\n".join([*lines[:at], boilerplate, *lines[at:]]))
        want.append("\n".join(lines))
    texts.append("seen just\ntwice here today\n" + prose(rng, 40))
    want.append(texts[-1])
    rows = drop_recurring_lines(documents(spark, texts)).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(want, 1))
    assert sum(r.n_lines_dropped for r in rows) == 40


def test_copies_are_left_whole(spark):
    rng = random.Random(6)
    text = "\n".join(prose(rng) for _ in range(8))
    docs = documents(spark, [text] * 20)
    assert {r.text for r in drop_recurring_lines(docs).collect()} == {text}


def test_short_lines_and_texts_of_mostly_boilerplate(spark):
    rng = random.Random(7)
    footer = [prose(rng) for _ in range(4)]
    own = [prose(rng, 25) for _ in range(12)]
    near = prose(rng, 12), [prose(rng) for _ in range(30)]
    texts = ["\n".join(["Les.", text, *footer]) for text in own]
    copies = ["\n".join([*near[1], f"{near[0]} {prose(rng, 1)}"]) for _ in range(12)]
    rows = drop_recurring_lines(documents(spark, texts + copies)).collect()
    got = {r.doc_id: r.text for r in rows}
    assert [got[i] for i in range(1, 13)] == own
    assert [got[i] for i in range(13, 25)] == copies


def test_columns_nulls_and_no_rows(spark):
    docs = documents(spark, ["x"]).where("false")
    assert drop_recurring_lines(docs).columns == [*docs.columns, "n_lines_dropped"]
    assert drop_recurring_lines(docs).count() == 0
    none = spark.createDataFrame([(None, "same old line", None)] * 9, "doc_id long, text string, template long")
    assert {tuple(r) for r in drop_recurring_lines(none).collect()} == {(None, "same old line", None, 0)}


FIRST, LAST = ([f"{a}{b}" for b in "aeiouy" for a in names] for names in (["J", "K", "L", "M", "N"], ["Smi", "Lor", "Tak", "Vou", "Zer"]))


def names(i):
    """Made-up names that differ from line to line."""
    return FIRST[i % 30], LAST[(7 * i + i // 30) % 30]


@pytest.mark.parametrize(
    "line",
    [
        lambda i: "Posted by {} {} in the World News section".format(*names(i)),
        lambda i: f"Posted by {names(i)[0]} in World News",
        lambda i: f"{names(i)[0]} reports from Paris today",
        lambda i: "{} {} is a staff writer at the Daily Post".format(*names(i)),
        lambda i: f"Read more stories by {names(i)[1]}",
        lambda i: f"Page {i} of {i + 3}",
    ],
)
def test_fields_may_stand_anywhere(spark, line):
    rng = random.Random(8)
    texts = [f"{prose(rng)}\n{line(i)}\n{prose(rng)}" for i in range(50)]
    want = [text.replace(f"\n{line(i)}", "") for i, text in enumerate(texts)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(documents(spark, texts)).collect()}
    assert [got[i] for i in range(1, 51)] == want


def test_prose_that_begins_or_ends_alike_stays(spark):
    rng = random.Random(9)
    texts = [f"At the end of the day {prose(rng, 7)}\n{prose(rng, 6)} as it was said before\nHe said {prose(rng, 2)}" for _ in range(60)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(documents(spark, texts)).collect()}
    assert [got[i] for i in range(1, 61)] == texts


def test_rows_of_data_stay_unless_they_recur(spark):
    rng = random.Random(10)
    row = lambda: f"{rng.choice(FIRST)} " + " ".join(str(rng.randrange(10**6)) for _ in range(6))
    own = ["\n".join([prose(rng, 40), *(row() for _ in range(5))]) for _ in range(40)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(documents(spark, [f"{t}\n2020 2021 2022" for t in own])).collect()}
    assert [got[i] for i in range(1, 41)] == own


def plain(texts, least=5):
    """The same tree with dictionaries, for texts that are no copies of each other."""
    leaves, lines = defaultdict(list), []
    for doc, text in enumerate(texts):
        for number, line in enumerate(text.split("\n")):
            tokens = line.split()
            numeric = [bool(re.search("[0-9]", t)) for t in tokens]
            if 2 * sum(numeric) <= len(tokens):
                tokens = ["0" if digit else t for digit, t in zip(numeric, tokens, strict=True)]
            n, half = len(tokens), len(tokens) // 2
            for tree, low, size in [(0, n, 0), (1, n - half, half), (2, 0, half), (3, n // 4, half)]:
                if tokens and (size or not tree):
                    is_open = range(low, low + size)
                    leaf = (n, tree, *((p, t) for p, t in enumerate(tokens) if p not in is_open))
                    leaves[leaf].append(doc)
                    lines.append((doc, number, leaf, [(p, tokens[p]) for p in is_open], n))
    often = {leaf for leaf, docs in leaves.items() if len(set(docs)) >= least}
    usual, seen = defaultdict(Counter), set()
    for doc, _, leaf, is_open, _ in lines:
        if leaf in often and (doc, leaf) not in seen:
            seen.add((doc, leaf))
            usual[leaf].update(is_open)
    follows = [
        (doc, number, leaf) for doc, number, leaf, is_open, n in lines
        if leaf in often and n - len(is_open) + sum(2 * usual[leaf][t] > len(set(leaves[leaf])) for t in is_open) >= 0.75 * n
    ]
    documents_of = defaultdict(set)
    for doc, _, leaf in follows:
        documents_of[leaf].add(doc)
    drop = {(doc, number) for doc, number, leaf in follows if len(documents_of[leaf]) >= least}
    return ["\n".join(x for k, x in enumerate(text.split("\n")) if (doc, k) not in drop) for doc, text in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_a_plain_tree(spark, seed):
    """Short lines of few different tokens, next to enough text of its own that no two documents are copies."""
    rng = random.Random(seed)
    say = lambda: " ".join(rng.choices(["a", "b", "c", "d", "7", "x9"], weights=[9, 5, 2, 1, 1, 1], k=rng.randint(1, 9)))
    texts = ["\n".join([prose(rng, 80), *(say() for _ in range(6))]) for _ in range(120)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(documents(spark, texts)).collect()}
    want = plain(texts)
    assert [got[i] for i in range(1, 121)] == want
    assert 0 < sum(t.count("\n") for t in want) < 6 * 120


def test_columns_with_names_of_helpers_stay(spark):
    docs = documents(spark, ["own words here\nsame line again"] * 9).selectExpr("doc_id", "text", "1 as _recurring", "2 as _doc", "3 as digest", "4 as leaf")
    rows = drop_recurring_lines(docs).collect()
    assert {tuple(r)[2:6] for r in rows} == {(1, 2, 3, 4)}
