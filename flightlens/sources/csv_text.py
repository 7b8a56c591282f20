"""How delivered CSV files are read: every field as text, exactly as written."""

from __future__ import annotations

# Stands for an empty field without quotes, which is NULL; a quoted one is empty text.  No field holds this text.
_NOTHING = "\x00"


def csv_options(line_breaks: bool = False) -> dict[str, str | bool]:
    """Options for headed files whose quotes are doubled inside quoted fields.

    With ``line_breaks``, quoted fields may hold line breaks; each file is
    then read by one task, however large it is.
    """
    return {"header": True, "escape": '"', "nullValue": _NOTHING, "inferSchema": False, "multiLine": line_breaks}
