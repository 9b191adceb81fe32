"""Inspect downloaded ZIP archives within a task and report why an archive is unusable."""

import lzma
import struct
import zipfile
import zlib
from xml.etree.ElementTree import ParseError

# Raised by the standard library and Arrow on truncated, corrupt, encrypted or mislabelled files.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ParseError,
    EOFError,
    OSError,
    OverflowError,
    LookupError,
    ValueError,
    RuntimeError,
)


class UnusableFileError(Exception):
    """Raised when a file cannot be read into rows. The argument is the status shown in the audit."""


def get_error_status(error: Exception) -> str:
    """Return the audit status for an ``UnusableFileError`` or one of ``CORRUPT_FILE_ERRORS``."""
    return str(error) if isinstance(error, UnusableFileError) else "unreadable"


def verify_archive(
    archive: zipfile.ZipFile, but: zipfile.ZipInfo | None = None
) -> None:
    """Verify all members in constant memory, skipping ``but``, which the caller will read anyway."""
    for member in archive.infolist():
        if member is not but:
            with archive.open(member) as stream:
                while stream.read(1 << 20):
                    pass


def find_member(
    archive: zipfile.ZipFile, suffix: str, substring: str = ""
) -> zipfile.ZipInfo:
    """Return the first member whose file name ends with ``suffix`` and contains ``substring``.

    ``substring`` must be lowercase and is matched case-insensitively.
    """
    for member in archive.infolist():
        file_name = member.filename.rpartition("/")[2]
        if file_name.endswith(suffix) and substring in file_name.lower():
            return member
    raise UnusableFileError("no_member")
