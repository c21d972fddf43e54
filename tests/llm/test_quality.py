import random
import re

from sellerflow.llm.quality import judge


def figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in (i, i + 1, i + 2)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


def test_figures_against_plain_python(documents):
    rng = random.Random(1)
    parts = ["a ", "b ", "é# ", "c\t", "\n", "a b ", "<x>\n", "long ", "\x0b", "a b c "]
    rows = list(enumerate(["".join(rng.choices(parts, k=rng.randint(0, 80))) for _ in range(150)] + [None, "", "\n\n", "w " * 5000]))
    found = {r.doc_id: tuple(r)[2:7] for r in judge(documents(rows)).collect()}
    assert {i: x for i, x in found.items() if i < 153} == {i: figures(text) for i, text in rows[:-1]}
    assert found[153] == (5000, 5000, 0, 0, 5000)


def test_lines_that_a_host_repeats_deplete_documents(documents):
    prose = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    menu = " ".join(f"menu{k}" for k in range(55))
    rows = [(2 * i, f"{prose(i)}\n {menu}") for i in range(20)]
    rows += [(2 * i, f"{menu.upper()}\nmore {'abc'[i % 3]}") for i in range(20, 24)]
    rows += [(101, f"{menu}\nanother host"), *((200 + 2 * i, prose(77)) for i in range(30)), (500, "few words")]
    found = {r.doc_id: r for r in judge(documents(rows)).collect()}
    assert [i for i, r in sorted(found.items()) if not r.kept] == [40, 42, 44, 46, 500]
    assert found[500].base_failed and not found[40].base_failed


def test_repeated_rows_and_empty_table(documents):
    rows = judge(documents([(1, "a b"), (1, "a b"), (None, "a b"), (1, None)])).collect()
    assert sorted((r.n_words, r.kept) for r in rows) == [(0, False), (2, False), (2, False), (2, False)]
    assert judge(documents([(1, "a")]).limit(0)).count() == 0
