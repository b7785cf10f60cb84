"""Token ids of words against those of whole texts."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from marketlens.llm.tokens import Encoder, tokenizer_json


def test_capitals_give_the_ids_of_the_whole_text():
    # Made-up texts: an added token in both spellings, and capitals before combining marks.
    texts = ["one <|ENDOFTEXT|> two", "one <|endoftext|> two", "T\u0308 H\u0331 A\u0308b", "The THE the\nIt's McDonald", "\u0130I \u212a", ""]
    encoder, whole = Encoder(tokenizer_json()), Tokenizer.from_str(tokenizer_json())
    ids, bounds = encoder(pa.array(texts))
    assert encoder.by_word and encoder.plain_words
    assert [x.tolist() for x in np.split(ids, bounds[1:-1])] == [whole.encode(t, add_special_tokens=False).ids for t in texts]
