"""File names and paths: suffixes, titles, safe names and landing paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a file system may refuse, replaced by '_' in safe names.
DRIVE_UNSAFE = r'[<>:"/\\|?*]'
MAIL_UNSAFE = r'[<>:"/\\|?*\x00]'
DRIVE_MAX_LEN = 255
MAIL_MAX_LEN = 200
DRIVE_EMPTY_NAME = "unnamed_file"
MAIL_EMPTY_NAME = "unnamed_attachment"

# MIME types of native drive documents, which are exported as text.
NATIVE_PREFIX = "application/vnd.google-apps."
NATIVE_TEXT_TYPES = [
    "application/vnd.google-apps.document",
    "application/vnd.google-apps.spreadsheet",
    "application/vnd.google-apps.presentation",
]


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def raw_suffix(name: Column) -> Column:
    """Text from the last dot of a name, case kept; null when the name has no
    dot or its only dot is the first character ('.mp3' has none)."""
    s = F.regexp_extract(name, r"(?s)^.+(\.[^.]*)$", 1)
    return F.when(s != "", s)


def suffix(name: Column) -> Column:
    """Lower-cased :func:`raw_suffix`."""
    return F.lower(raw_suffix(name))


def stem(name: Column) -> Column:
    """The name without its :func:`raw_suffix`."""
    s = raw_suffix(name)
    return F.when(s.isNull(), name).otherwise(
        F.substring(name, F.lit(1), F.length(name) - F.length(s))
    )


def title(path: Column, limit: int = 255) -> Column:
    """File stem of the last path segment, cut to ``limit`` characters."""
    return F.substring(stem(file_name(path)), 1, limit)


def _truncate_keep_extension(safe: Column, limit: int) -> Column:
    # Python's os.path.splitext on a name without leading dots: the extension
    # runs from the last dot. Stem slicing follows Python's name[:k] rules,
    # including a negative k when the extension alone is longer than the limit.
    ext = F.regexp_extract(safe, r"(?s)^.+(\.[^.]*)$", 1)
    base = F.substring(safe, F.lit(1), F.length(safe) - F.length(ext))
    keep = F.lit(limit) - F.length(ext)
    cut = F.when(keep >= 0, F.substring(base, F.lit(1), keep)).otherwise(
        F.substring(base, F.lit(1), F.greatest(F.length(base) + keep, F.lit(0)))
    )
    return F.when(F.length(safe) <= limit, safe).otherwise(
        F.when(ext == "", F.substring(safe, 1, limit)).otherwise(F.concat(cut, ext))
    )


def sanitize_name(name: Column, profile: str = "drive") -> Column:
    """Safe file name for the 'drive' or 'mail' profile.

    Unsafe characters become '_', spaces and dots are trimmed at both ends,
    and long names are cut keeping their extension. An empty result gets a
    fixed placeholder. A null drive name stays null; a null mail name gets
    the placeholder.
    """
    if profile == "drive":
        unsafe, limit, empty = DRIVE_UNSAFE, DRIVE_MAX_LEN, DRIVE_EMPTY_NAME
    elif profile == "mail":
        unsafe, limit, empty = MAIL_UNSAFE, MAIL_MAX_LEN, MAIL_EMPTY_NAME
    else:
        raise ValueError(f"unknown profile {profile!r}")
    replaced = F.regexp_replace(name, unsafe, "_")
    trimmed = F.btrim(replaced, F.lit(" ."))
    filled = F.when(trimmed == "", F.lit(empty)).otherwise(trimmed)
    safe = _truncate_keep_extension(filled, limit)
    if profile == "mail":
        return F.when(name.isNull() | (name == ""), F.lit(empty)).otherwise(safe)
    return safe


def is_native_document(mime_type: Column) -> Column:
    return F.coalesce(mime_type.startswith(NATIVE_PREFIX), F.lit(False))


def landing_path(seq: Column, file_id: Column, safe_name: Column, mime_type: Column,
                 with_sequence: bool = True) -> Column:
    """Relative landing path ``<seq>_<file id>/<safe name>``.

    The sequence is padded to at least three digits. Native documents get a
    '.txt' ending unless the safe name already ends in '.txt' (case counts).
    """
    name = F.when(
        is_native_document(mime_type) & ~F.coalesce(safe_name.endswith(".txt"), F.lit(False)),
        F.concat(safe_name, F.lit(".txt")),
    ).otherwise(safe_name)
    if with_sequence:
        return F.concat(F.format_string("%03d_", seq), file_id, F.lit("/"), name)
    return F.concat(file_id, F.lit("/"), name)


def path_depth(path: Column) -> Column:
    """Number of '/'-separated segments of a path."""
    return F.size(F.split(path, "/"))
