"""The fast encoder gives what the tokenizers library gives for whole texts."""

import pyarrow as pa
from tokenizers import Tokenizer

from clickmill.llm.token_files import WordEncoder
from clickmill.llm.vocabulary import tokenizer_file

# Made-up texts with odd spaces, control characters and special strings.
TEXTS = [
    None, "", " ", "one", "one two  three", " a", "a ", "a \n b\n\n c", "x\x00 y", "a 　b", "a \x85b\xa0c",
    "<|endoftext|> a <|endoftext|>b", "a\tb \x1cc", "'s it's  't", "naïve 東京 😀 one two", "word " * 5000 + "end",
]


def test_encoder_equals_the_library():
    library = Tokenizer.from_file(tokenizer_file())
    encode = WordEncoder(tokenizer_file())
    for texts in (TEXTS, TEXTS[:2], TEXTS[3:5], []):
        found = [ids.tolist() for ids in encode(pa.array(texts, pa.string()))]
        assert found == [library.encode(text or "", add_special_tokens=False).ids for text in texts]
