"""Convert text to and from code point arrays for vectorized lookups of character properties."""

import numpy as np
import regex

CODE_POINTS = 0x110000

# Only the first four Unicode planes contain letters.
_LETTER_CODE_POINT_LIMIT = 0x40000


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def from_code_points(code_points: np.ndarray) -> str:
    return (
        code_points.astype("<u4", copy=False)
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )


def code_points_of_class(letter_class: str) -> np.ndarray:
    """Return the code points that match a regex character class of letters."""
    return to_code_points(
        "".join(
            regex.findall(
                f"{letter_class}+",
                from_code_points(np.arange(_LETTER_CODE_POINT_LIMIT)),
            )
        )
    )
