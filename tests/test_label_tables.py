"""Rule tables against a plain-Python statement of each rule, over the real distinct values."""

import pyarrow.parquet as pq
import pytest

from adfold.plans import labels


def _distinct(root, table, *cols):
    t = pq.read_table(f"{root}/{table}.parquet", columns=list(cols)).to_pylist()
    return {tuple(r[c] for c in cols) for r in t}


def _has(text, word):
    return text is not None and word in text.lower()


def py_product(c, variant):
    tins = "bravery bandages tins" if variant == "bing" else "tins"
    rules = [(("monster",), "Bravery Bandages Monster"), (("pets",), "Bravery Bandages Peculiar Pets"),
             (("eva chen",), "Fernleaf x Eva Chen"), ((tins,), "Bravery Bandages Tins"),
             (("bravery",), "Bravery Bandages"), (("hydrocolloid", "face saver"), "Hydrocolloid Face Savers"),
             (("refill",), "Refills"), (("ointment",), "Ointments"), (("kit",), "Kits"),
             (("bandage",), "Other Bandages"), (("bundle",), "Bundles")]
    for words, label in rules:
        if any(_has(c, w) for w in words):
            return label
    return "Unknown"


def py_bing_tactic(c):
    low = c.lower() if c is not None else None

    def after_first(word):
        return low is not None and word in low[1:]
    if _has(c, "smart shopping"):
        return "Bing Shopping Smart"
    if _has(c, "holiday shopping"):
        return "Bing Holidy Shopping"
    if after_first("nonbrand"):
        return "Bing Search Nonbrand"
    if _has(c, "brand terms") or after_first("brand"):
        return "Bing Search Brand"
    if _has(c, "display") or _has(c, "youtube"):
        return "Bing Youtube"
    return "Bing Search Nonbrand"


def py_social(c):
    for w, label in (("retargeting", "Retargeting"), ("prospecting", "Prospecting"), ("retention", "Retention")):
        if _has(c, w):
            return f"Facebook {label}"
    return "Facebook Unknown"


def py_utm_engine(s, m, c):
    ls = s.lower() if s is not None else None
    lm = m.lower() if m is not None else None
    house = c is not None and len(c) >= 7 and c.startswith("hx") and c[3:7] == "nova"
    if ls == "google" and m == "cpc":
        e = "Google"
    elif ls == "youtube" and house:
        e = "Google"
    elif ls == "bing" and lm == "cpc":
        e = "Bing"
    elif ls == "snapchat" and lm == "cpc":
        e = "Snapchat"
    elif ls == "facebook" and lm == "paidsocial":
        e = "Facebook"
    elif ls == "pinterest" and lm == "paidsocial":
        e = "Pinterest"
    elif ls in ("dotdash", "ttd", "healthline", "triplelift", "spotify", "innovid", "wunderkind"):
        e = {"dotdash": "Dotdash", "ttd": "TTD", "healthline": "Healthline", "triplelift": "Triplelift",
             "spotify": "Spotify", "innovid": "Innovid", "wunderkind": "TTD"}[ls]
    elif house:
        e = None if s is None else s[:1].upper() + s[1:].lower()
    else:
        e = "Unknown"
    return "TikTok" if e in ("Copy_link", "Tiktok") else e


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _got(df):
    return {tuple(r[:-1]): r[-1] for r in df.collect()}


def test_product_from_campaign(spark, root):
    exp = {("marketplace", c): py_product(c, "marketplace")
           for (c,) in _distinct(root, "market_campaigns", "campaign_name") if c is not None}
    exp.update({("bing", c): py_product(c, "bing") for (c,) in _distinct(root, "search_ads", "campaign")
                if c is not None})
    assert _got(labels.product_from_campaign(spark, root)) == exp


def test_bing_tactic(spark, root):
    exp = {(c,): py_bing_tactic(c) for (c,) in _distinct(root, "search_ads", "campaign")}
    assert _got(labels.bing_tactic(spark, root)) == exp


def test_social_tactic(spark, root):
    exp = {(c,): py_social(c) for (c,) in _distinct(root, "social_ads", "campaign")}
    assert _got(labels.social_tactic(spark, root)) == exp


def test_marketplace_engine(spark, root):
    exp = {(t, ct): ("AmazonDSP" if t == "dsp" else (None if ct is None else "Amazon" + ct))
           for t, ct in _distinct(root, "market_campaigns", "channel_type", "campaigntype")}
    assert _got(labels.marketplace_engine(spark, root)) == exp


def test_utm_engine(spark, root):
    exp = {(s, m, c): py_utm_engine(s, m, c) for s, m, c in _distinct(root, "web_sessions", "source", "medium",
                                                                      "campaign")}
    assert _got(labels.utm_engine(spark, root)) == exp


def test_normalize_device(spark, root):
    bing = {"Mobile Phone": "Mobile", "Smartphone": "Mobile", "Tablet": "Tablet", "Computer": "Desktop"}
    fb = {"desktop": "Desktop", "mobile_app": "Mobile", "mobile_web": "Mobile", "unknown": "Unknown"}
    ga = {"desktop": "Desktop", "mobile": "Mobile", "tablet": "Tablet"}
    exp = {("bing", d): bing.get(d, "Unknown") for (d,) in _distinct(root, "search_ads", "device")}
    exp.update({("facebook", d): fb.get(d, d) for (d,) in _distinct(root, "social_ads", "device_platform")})
    exp.update({("analytics", d): ga.get(d, "Unknown") for (d,) in _distinct(root, "web_sessions", "device")})
    assert _got(labels.normalize_device(spark, root)) == exp
