"""Run parameters shared by the marketing jobs.

Every job that reads a tenant's feeds takes a :class:`Tenant`; nothing about a
tenant, its brand or its reporting calendar is hard-coded in the operators.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Tenant:
    """Who a report is for and which calendar it closes on.

    ``client`` is compared exactly against the feeds' ``client`` column (case
    variants are other tenants). ``brand`` filters the shared marketplace feeds.
    ``as_of`` is the first day that is *not* closed: rows dated on or after it are
    partial or future days and are left out of closed-day feeds. ``house_pattern``
    is a SQL ``LIKE`` pattern (case-sensitive, ``_`` matches any character) that
    recognises the tenant's own campaigns in web-analytics UTM fields.
    """

    client: str = "fernleaf"
    brand: str = "fernleaf"
    as_of: dt.date = dt.date(2025, 1, 1)
    house_pattern: str = "hx_nova%"
    # marketplace channel ids of the sponsored-ads/DSP report and of grocery delivery
    amazon_channel_ids: tuple[str, ...] = ("3729", "3775")
    amazon_since: dt.date = dt.date(2021, 11, 1)
    instacart_channel_id: str = "3764"
    # the one campaign name that is always a brand-stage campaign on the marketplace
    brand_stage_campaigns: tuple[str, ...] = field(default=())
    # label of the co-branded product line (first name of the tenant's brand)
    collab_label: str = ""

    def brand_campaigns(self) -> tuple[str, ...]:
        if self.brand_stage_campaigns:
            return self.brand_stage_campaigns
        return (f"{self.client}_Display_US_Amazon_Awareness_OTT_AmazonFireTV_FirstAid",)

    def collab_product(self) -> str:
        return self.collab_label or f"{self.client.capitalize()} x Eva Chen"


DEFAULT_TENANT = Tenant()
