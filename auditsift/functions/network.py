"""Numeric conversions for IPv4 addresses and CIDR blocks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    lit,
    split,
    substring_index,
    when,
)

from auditsift.functions.columns import ColumnOrName, to_column

ADDRESS_BITS = 32

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4_PATTERN = rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"
_PREFIX_LENGTH_PATTERN = r"(?:3[0-2]|[12]?\d)"


def ipv4_to_long(address: ColumnOrName) -> Column:
    """Convert an IPv4 address to a long, or null for IPv6, host names, leading zeros and other invalid input."""
    address = to_column(address)
    numeric_address = aggregate(
        split(address, r"\."),
        lit(0).cast("long"),
        lambda acc, octet: acc * 256 + octet.try_cast("long"),
    )
    return when(address.rlike(rf"\A{_IPV4_PATTERN}\z"), numeric_address)


def cidr_prefix_length(cidr: ColumnOrName) -> Column:
    """Return the prefix length of ``a.b.c.d/n``, or null unless the entire string is a valid CIDR block."""
    cidr = to_column(cidr)
    return when(
        cidr.rlike(rf"\A{_IPV4_PATTERN}/{_PREFIX_LENGTH_PATTERN}\z"),
        substring_index(cidr, "/", -1).try_cast("int"),
    )


def network_prefix(
    numeric_address: ColumnOrName, prefix_length: ColumnOrName
) -> Column:
    """Return the leading ``prefix_length`` bits of a numeric IPv4 address."""
    return call_function(
        "shiftright",
        to_column(numeric_address),
        ADDRESS_BITS - to_column(prefix_length),
    )
