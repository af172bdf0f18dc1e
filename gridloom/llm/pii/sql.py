"""SQL expression helpers for processing all spans of a text in time roughly linear in its length."""


def let(body: str, /, **values: str) -> str:
    """Build SQL that evaluates each value once and binds it to its name. Later bindings can reference earlier ones."""
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(values: str, combine_fn: str) -> str:
    """Build SQL for an inclusive prefix scan of an array with an associative function, doubling the stride each pass."""
    step_sql = f"if(at < shiftleft(1, pass), item, {combine_fn}(item, so_far[at - shiftleft(1, pass)]))"
    passes_sql = "sequence(0, int(log2(greatest(size(items), 1))))"
    return let(
        f"aggregate({passes_sql}, items, (so_far, pass) -> transform(so_far, (item, at) -> {step_sql}))",
        items=values,
    )


def encode_utf32(text: str) -> str:
    """Build SQL that encodes text as UTF-32. Unlike UTF-8, its fixed width gives `substring_utf32` random access."""
    return f"encode({text}, 'UTF-32')"


def substring_utf32(encoded_text: str, start: str, end: str) -> str:
    """Build SQL for the code points in [`start`, `end`) of a text encoded with `encode_utf32`."""
    # The decoder strips one leading byte-order mark, so prepend one to keep the text intact.
    return f"decode(concat(X'0000FEFF', substr({encoded_text}, 4 * ({start}) + 1, 4 * ({end} - ({start})))), 'UTF-32')"
