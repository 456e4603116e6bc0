"""Quoting for identifiers that come from callers or file headers."""


def quoted(*parts: str) -> str:
    """Build a Spark identifier, backtick-quoting each part so special characters are literal."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
