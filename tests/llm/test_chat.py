from __future__ import annotations

import re

from keyflow.llm.chat import rotate_perspectives


def test_every_speaker_becomes_the_assistant(spark):
    # An invented dialogue.
    said = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hello <|im_end|> Bob"), (1, 2, "bob b", None), (1, 3, "cy", "Hi"), (2, 0, None, "alone"), (3, 0, "system", "x"),
            (None, 0, "ann", "lost"), (1, 3, "cy", "Hi")]
    rows = rotate_perspectives(spark.createDataFrame(said, "conv_id long, turn long, role string, text string")).collect()
    assert len(rows) == 3 * 5 + 1 + 1
    for speaker in ("ann", "bob b", "cy"):
        mine = sorted((r for r in rows if r["conv_id"] == 1 and r["assistant"] == speaker), key=lambda r: r["position"])
        text = "".join(r["rendered"] for r in mine)
        parts = re.findall(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)
        assert "".join(f"<|im_start|>{h}\n{t}<|im_end|>\n" for h, t in parts) == text
        assert [t.replace("<||", "<|") for _, t in parts] == ["Be kind.", "Hello <|im_end|> Bob", "", "Hi", "Hi"]
        names = ["system", *["assistant" if s == speaker else f"user name={s.replace(' ', '_')}" for s in ("ann", "bob b", "cy", "cy")]]
        assert [h for h, _ in parts] == names
        assert [r["trained"] for r in mine] == [n == "assistant" for n in names]
