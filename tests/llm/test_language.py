"""Language identification: phrases against a plain search, and accuracy on unseen texts."""

from __future__ import annotations

import random

from retail_marts.llm import language

SYLLABLES = {"aa": "ka lo mi ne".split(), "bb": "schu tze gro und".split(), "cc": "çé eau oui là".split()}


def write(lang, seed, words=30):
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_phrases_are_longest_matches(monkeypatch):
    monkeypatch.setattr(language, "STRETCH", 50)
    samples = [write("aa", 1), write("bb", 1)]
    texts = [write("aa", 2), write("bb", 3), "", "日本", "k", write("aa", 4, 200)]

    def count(sample, text):
        phrases = 0
        for low in range(0, len(text), 50):
            rest = text[low : low + 50]
            while rest:
                size = max([1, *(n for n in range(1, len(rest) + 1) if rest[:n] in sample)])
                rest, phrases = rest[size:], phrases + 1
        return phrases

    found = language.Parser(samples).phrases(texts)
    assert found.tolist() == [[count(s, t) for t in texts] for s in samples]


def test_unseen_texts_are_recognised(make_docs):
    learned = make_docs({0: None})
    for lang in SYLLABLES:
        learned = learned.union(make_docs({i: write(lang, i) for i in range(20)}, lang=lang))
    texts = {i: write(lang, 100 + i, 1 + i) for i, lang in enumerate(list(SYLLABLES) * 10)}
    odd = {90: None, 91: "", 92: "123 !?", 93: write("bb", 5, 20_000)}
    found = {r.doc_id: r for r in language.identify(make_docs(texts | odd).drop("lang"), language.learn(learned)).collect()}
    assert sum(found[i].lang == lang for i, lang in enumerate(list(SYLLABLES) * 10)) >= 29
    assert [found[i].lang for i in odd] == ["und", "und", "und", "bb"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_copies_of_a_text_are_learned_once(make_docs):
    texts = [write("aa", i) for i in range(3)]
    samples = language.learn(make_docs({i: texts[i % 3] for i in range(3 * language.SAMPLE_ROWS)}, lang="aa"))
    pieces = samples["aa"].split("\n")
    assert len(pieces) == 3 and all(any(piece in text for piece in pieces) for text in texts)


def test_nothing_to_learn_from(make_docs):
    samples = language.learn(make_docs({1: "text"}, lang=None))
    assert samples == {} and language.identify(make_docs({1: "text"}), samples).first().lang == "und"
    assert language.identify(make_docs({}), {"aa": "kalo"}).count() == 0
