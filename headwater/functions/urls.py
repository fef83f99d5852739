"""Request paths built per catalog key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Request path of the latest-resources endpoint for one dam; {} is the encoded dam id.
RESOURCES_PATH_TEMPLATE = "/dams/{}/resources/latest"


def encode_path_segment(text: Column) -> Column:
    """Percent-encode text as one URL path segment.

    Unreserved characters (letters, digits, ``-._~``) stay; every other character becomes ``%XX``
    of its UTF-8 bytes, so a space is ``%20``. Built on form encoding, whose only differences are
    ``+`` for a space, a literal ``*`` and an encoded ``~``.
    """
    form = F.url_encode(text)
    return F.replace(F.replace(F.replace(form, F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A")),
                     F.lit("%7E"), F.lit("~"))


def resources_path(key: Column, template: str = RESOURCES_PATH_TEMPLATE) -> Column:
    """The request path for one key."""
    return F.format_string(template.replace("{}", "%s"), encode_path_segment(key))
