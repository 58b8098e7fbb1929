"""Token ids against the public library and a direct search for the best cut."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from churnlens.llm.pieces import SPACE, Pieces, decode, encode, encode_checked, load_pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def made_up(n, seed, letters="ab e\n\té🙂\x00<s>  ingthe"):
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.choice([0, 1, 5, 80, 300]))) for _ in range(n)]


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs the public model files")
def test_ids_and_round_trip(spark):
    model, library = load_pieces(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = made_up(300, 1) + ["the" * 3000, " ", "  a  ", None, "Ein Satz, noch einer."]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    coded = encode(docs, model)
    ids = {r.doc_id: r.token_ids for r in coded.collect()}
    assert ids == {i: library.encode(t or "") for i, t in enumerate(texts)}
    back = {r.doc_id: r.text for r in decode(coded.drop("text"), model).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}
    assert encode(docs.limit(0), model).count() == 0
    checked = encode_checked(docs, model)
    assert checked.columns == ["doc_id", "text", "token_ids", "restored"]
    assert {r.doc_id: (r.token_ids, r.restored) for r in checked.collect()} == {i: (own, True) for i, own in ids.items()}


def best_cut(word, scores, worst):
    best = {0: (0.0, [])}
    for end in range(1, len(word) + 1):
        options = [
            (best[start][0] + scores.get(word[start:end], worst), [*best[start][1], word[start:end]])
            for start in range(end) if word[start:end] in scores or start == end - 1
        ]
        best[end] = max(options, key=lambda o: o[0])
    return best[len(word)]


def test_viterbi_finds_the_best_total_score():
    rng = np.random.default_rng(3)
    names = ["<unk>", SPACE, *"abc", "ab", "bc", "abc", SPACE + "a", SPACE + "ab", "cab", "aa"]
    model = Pieces(names, -rng.random(len(names)) * 9, np.arange(len(names)) > 0, merges=False)
    scores = {n: s for n, s in zip(names[1:], model.scores[1:], strict=True)}
    worst = model.scores.min() - 10
    for text in [t for t in made_up(200, 5, "aabbcc x") if t]:
        ids, total, count = model.encode(text), 0.0, 0
        for word in (SPACE + text.replace(" ", SPACE)).replace(SPACE, " " + SPACE).split():
            score, parts = best_cut(word, scores, worst)
            total += score
            count += len(parts)
        unknown = text.count("x")
        assert sum(model.scores[i] for i in ids if i) + unknown * worst == pytest.approx(total)
