"""Normalize IPv4 and IPv6 addresses to sortable keys and match them against CIDR rules.

A key is the IP version digit followed by the address in fixed-width hex. A CIDR block is therefore a
contiguous key range that can never match an address of the other IP version.
"""

from __future__ import annotations

import ipaddress
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthfeed.functions.sql import let_sql, full_match_sql
from hearthfeed.functions.text import trim_sql

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_HEXTET = r"[0-9a-f]{1,4}"
_OPTIONAL_HEXTETS = rf"(?:{_HEXTET}(?::{_HEXTET}){{0,6}})?"
_IPV6 = rf"{_HEXTET}(?::{_HEXTET}){{7}}|{_OPTIONAL_HEXTETS}::{_OPTIONAL_HEXTETS}"
_IPV4_MAPPED_PREFIX = "0" * 20 + "ffff"


def address_key(column: str) -> Column:
    """Return the key for the IP address in `column`, or null if malformed. IPv4-mapped IPv6 is treated as IPv4."""
    key = f"if({full_match_sql('address', _IPV4)}, concat('4', {_ipv4_hex_sql('address')}), {_ipv6_key_sql('address')})"
    return F.expr(let_sql("address", f"lower({trim_sql(column)})", key))


def _ipv4_hex_sql(address: str) -> str:
    int_value = f"aggregate(split({address}, '[.]'), 0L, (total, octet) -> total * 256 + cast(octet AS int))"
    return f"lpad(lower(hex({int_value})), 8, '0')"


def _ipv6_key_sql(address: str) -> str:
    ipv4_hex = _ipv4_hex_sql(f"substring_index({address}, ':', -1)")
    ipv4_as_hextets = f"concat(regexp_extract({address}, '.*:', 0), overlay({ipv4_hex} PLACING ':' FROM 5 FOR 0))"
    normalized = f"if({full_match_sql(address, f'[0-9a-f:]*:{_IPV4}')}, {ipv4_as_hextets}, {address})"

    padded = "array_join(transform(regexp_extract_all(half, '[^:]+', 0), part -> lpad(part, 4, '0')), '')"
    halves = f"if({full_match_sql('groups', _IPV6)}, transform(split(groups, '::'), half -> {padded}), NULL)"
    # "::" must expand to at least one all-zero hextet.
    expanded = """CASE WHEN size(halves) = 1 THEN halves[0]
                     WHEN length(halves[0]) + length(halves[1]) < 32
                     THEN concat(halves[0], lpad(halves[1], 32 - length(halves[0]), '0')) END"""
    hex_digits = let_sql("groups", normalized, let_sql("halves", halves, expanded))
    return f"regexp_replace(concat('6', {hex_digits}), '^6{_IPV4_MAPPED_PREFIX}', '4')"


@dataclass(frozen=True)
class AddressRule:
    """A single IP address or CIDR block, represented as an inclusive range of address keys."""

    first: str
    last: str

    @classmethod
    def parse(cls, text: str) -> AddressRule:
        """Parse a rule such as `10.0.0.0/8`; raise ValueError if it is not an IP address or CIDR block."""
        if "%" in text:
            raise ValueError(f"an address rule cannot name a zone: {text!r}")
        network = ipaddress.ip_network(text.strip(), strict=False)
        bounds = [network.network_address, network.broadcast_address]
        if network.version == 6 and all(
            bound.ipv4_mapped is not None for bound in bounds
        ):
            bounds = [bound.ipv4_mapped for bound in bounds]
        return cls(*(f"{bound.version}{bound.packed.hex()}" for bound in bounds))

    def covers(self, key: Column) -> Column:
        """Check whether an `address_key` is in the range. A malformed address yields false rather than null."""
        return F.coalesce(key.between(self.first, self.last), F.lit(False))
