"""Finding benchmark items wherever they stand in a text."""

from clickmill.llm.decontamination import ItemIndex


def test_short_item_with_a_common_opening_at_every_place():
    """Made-up questions: all open alike, so only their last words tell them apart."""
    opening = "which of the following is"
    items = [(n, f"{opening} red{n} green{n}".encode(), f"blue{n} grey{n} pink{n}".encode()) for n in range(40)]
    items.append((40, " ".join(f"long{n}" for n in range(20)).encode(), b"answer"))
    index = ItemIndex(items, threshold=0.6, overlap=0.8)
    question = b" ".join(items[7][1:])
    for before in range(3 * index.stride):
        text = b"filler " * before + question + b" filler" * 50
        assert [match.item for match in index.matches(text)] == [7], before
