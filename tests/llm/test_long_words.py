"""Toxicity of texts without spaces."""

from cropwatch.llm import toxicity
from cropwatch.llm.recurrent import Network


def test_all_of_a_long_word_is_scored():
    text = ("天地玄黄宇宙洪荒" * 9).encode()
    pieces = toxicity.short_words(b"Some " + text)
    assert pieces[0] == b"some" and b"".join(pieces[1:]) == text
    assert all(len(p) <= 48 and p.decode() for p in pieces)
    ends = [text + x.encode() for x in ("日月盈昃", "辰宿列张")]
    assert len(set(toxicity.text_logits(Network({}), ends))) == 2
