import os
import random

from tokenizers import Tokenizer, models, pre_tokenizers

from pulsesync.llm import token_counts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def reference(vocabulary):
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], unk_id=0))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace(prepend_scheme="always")])
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def made_up_texts():
    rng = random.Random(6)
    alphabet = "aaabcdeethinostr éß漢͸͹\n\x1c.,#"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.choice([1, 5, 60, 400]))) for _ in range(300)]
    return [*texts, "", " \n", "the cat sat on the mat", "a" * 5000, "͸͹͸a͸", "a▁▁b ▁c", "▁", "▁▁ x▁", "the▁cat ▁▁▁sat"]


def test_counts_equal_the_tokenizer(spark):
    vocabulary = token_counts.ranked_vocabulary(MODEL)
    count = reference(vocabulary)
    rows = [*enumerate(made_up_texts()), (-1, None)]
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.token_counts(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary).collect()}
    assert got == {i: count(t or "") for i, t in rows}


def test_ties_go_to_the_piece_that_starts_first():
    vocabulary = [(p, s) for p, s in [("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("aba", -3.0), ("▁a", -2.0), ("bab", -3.0)]]
    count, counter = reference(vocabulary), token_counts.PieceCounter(vocabulary)
    for n in range(1, 256):
        word = bin(n)[2:].replace("0", "a").replace("1", "b")
        assert counter.of_word(word) == count(word), word


def test_empty_table(spark):
    assert token_counts.token_counts(spark.createDataFrame([], "doc_id long, text string"), [("a", -1.0)]).collect() == []
