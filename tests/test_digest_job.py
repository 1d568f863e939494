"""The digest job numbers every audit finding once, in headline order."""

from __future__ import annotations

import json

from costlens.plans import inventory_jobs

AUDITS = {
    "instances": inventory_jobs.unlabeled_instances,
    "buckets": inventory_jobs.unlabeled_buckets,
    "volumes": inventory_jobs.unlabeled_volumes,
    "ips": inventory_jobs.unlabeled_ips,
    "forwarding_rule": inventory_jobs.unlabeled_forwarding_rules,
}


def test_digest_covers_each_finding_once(spark, odd):
    digest = inventory_jobs.unlabeled_digest(spark, odd).collect()
    by_kind = {}
    for r in digest:
        by_kind.setdefault(r["kind"], []).append(r)
    for kind, audit in AUDITS.items():
        found = audit(spark, odd).collect()
        rows = sorted(by_kind.get(kind, []), key=lambda r: r["ordinal"])
        assert [r["ordinal"] for r in rows] == list(range(1, len(found) + 1)), kind
        heads = [r["headline"] for r in rows]
        assert heads == sorted(heads, key=lambda h: (h is None, h or "")), kind
        first = found[0].__fields__[0] if found else None
        assert sorted(heads, key=str) == sorted((f[first] for f in found), key=str), kind
        for r in rows:
            assert isinstance(json.loads(r["details"]), dict)
