import random

from tokenizers import Tokenizer, models

from riskflow.llm.token_counts import SPACE, WordCounter, count_tokens


def reference(pieces):
    vocabulary = [("<unk>", -100.0), *pieces, *((f"<0x{b:02X}>", -99.0) for b in range(256))]
    return Tokenizer(models.Unigram(vocabulary, 0, True))


def test_counts_match_the_unigram_tokenizer(texts):
    rng = random.Random(5)
    for crossing in ([], [("a" + SPACE + "b", -1.0)]):
        pieces = {SPACE: -3.0, "a": -2.0, "b": -2.0, "w": -1.0}
        for _ in range(150):  # whole-number scores make many ties
            pieces[rng.choice(["", SPACE]) + "".join(rng.choice("abw12") for _ in range(rng.randrange(1, 5)))] = -float(rng.randrange(1, 5))
        pieces = [*pieces.items(), *crossing]
        tokenizer, counter = reference(pieces), WordCounter(pieces)
        samples = ["".join(rng.choice("ab w12é") for _ in range(rng.randrange(1, 40))) for _ in range(500)]
        for text in [*samples, *(t for t in texts if t and len(t) < 5000)]:
            want = len(tokenizer.encode(SPACE + text.replace(" ", SPACE)).ids)
            assert counter.count(text) == want, text


def test_table(odd_documents, no_documents, texts):
    pieces = [(SPACE + "w", -1.0), ("1", -2.0)]
    got = {r.doc_id: r for r in count_tokens(odd_documents, pieces).collect()}
    assert [got[i].n_chars for i in range(len(texts))] == [len(t or "") for t in texts]
    assert got[texts.index("")].n_tokens == got[texts.index(None)].n_tokens == 0
    assert count_tokens(no_documents, pieces).count() == 0
