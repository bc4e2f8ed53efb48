"""A slow, literal pandas version of the credit-panel rules.

It walks each customer's rows in order with plain Python and pandas, as an
independent statement of what the Spark jobs must return.  Only for tests.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd

DEC = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
PLAIN = re.compile(r"^[-+]?(\d*\.)?\d+$")
CODE = re.compile(r"^[A-Za-z_]+$")
DUR = re.compile(r"(\d+) Years and (\d+) Months")
SLOTS = [f"Last_Loan_{i}" for i in range(1, 10)]


def read_num(s):
    if s is None or (isinstance(s, float) and math.isnan(s)):
        return np.nan
    if not DEC.match(s):
        return np.nan
    v = float(s.strip())
    return v if math.isfinite(v) else np.nan


def parse_dirty(s):
    if s is None or (isinstance(s, float) and math.isnan(s)):
        return np.nan
    return read_num(s.replace("_", ""))


def trunc(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return np.nan
    t = math.trunc(v)
    return float(t) if -(2**63) <= t < 2**63 else np.nan


def plain(s):
    if s is None or not PLAIN.match(s):
        return np.nan
    v = float(s)
    return v if math.isfinite(v) else np.nan


def months(s):
    if s is None:
        return np.nan
    m = DUR.search(s)
    return np.nan if m is None else float(int(m.group(1)) * 12 + int(m.group(2)))


def items(s):
    if s is None:
        return []
    return [x[4:] if x.startswith("and ") else x for x in s.split(", ")]


def ffill_bfill(values: list) -> list:
    out, last = [], None
    for v in values:
        if not _missing(v):
            last = v
        out.append(last)
    first = next((v for v in values if not _missing(v)), None)
    return [first if _missing(v) else v for v in out]


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def median(vals):
    vals = sorted(v for v in vals if not _missing(v))
    if not vals:
        return np.nan
    n = len(vals)
    return vals[n // 2] if n % 2 else (vals[n // 2 - 1] + vals[n // 2]) / 2


def modes(vals):
    vals = [v for v in vals if not _missing(v)]
    if not vals:
        return []
    counts = pd.Series(vals).value_counts()
    top = counts.max()
    return sorted(counts[counts == top].index.tolist())


def mad(vals):
    m = median(vals)
    return median([abs(v - m) for v in vals if not _missing(v)])


def zscores(vals, fallback):
    m = median(vals)
    d = mad(vals)
    nonnull = [v for v in vals if not _missing(v)]
    out = []
    for v in vals:
        if _missing(v):
            out.append(np.nan)
        elif d > 0:
            out.append((v - m) / d)
        elif all(x == m for x in nonnull):
            out.append(0.0)
        elif fallback > 0:
            out.append((v - m) / fallback)
        else:
            out.append(math.inf if v > m else (-math.inf if v < m else np.nan))
    return out


def parse(raw: pd.DataFrame) -> pd.DataFrame:
    p = pd.DataFrame({"_c0": raw["_c0"], "ID": raw["ID"], "Customer_ID": raw["Customer_ID"]})
    age = raw["Age"].map(lambda s: trunc(parse_dirty(s)))
    p["Age"] = age.where((age > 0) & (age <= 100))
    p["Occupation"] = raw["Occupation"].map(lambda s: None if s == "_______" else s)
    p["Annual_Income"] = raw["Annual_Income"].map(parse_dirty)
    p["Monthly_Inhand_Salary"] = raw["Monthly_Inhand_Salary"].map(read_num)
    acc = raw["Num_Bank_Accounts"].map(lambda s: trunc(read_num(s)))
    p["Num_Bank_Accounts"] = acc.where(acc >= 0)
    p["Num_Credit_Card"] = raw["Num_Credit_Card"].map(lambda s: trunc(read_num(s)))
    p["Interest_Rate"] = raw["Interest_Rate"].map(read_num)
    p["Num_of_Loan"] = raw["Type_of_Loan"].map(lambda s: 0 if s is None else len(s.split(", ")))
    p["Delay_from_due_date"] = raw["Delay_from_due_date"].map(lambda s: trunc(read_num(s)))
    p["Num_of_Delayed_Payment"] = raw["Num_of_Delayed_Payment"].map(parse_dirty)
    p["Changed_Credit_Limit"] = raw["Changed_Credit_Limit"].map(lambda s: np.nan if s == "_" else read_num(s))
    p["Num_Credit_Inquiries"] = raw["Num_Credit_Inquiries"].map(read_num)
    p["Credit_Mix"] = raw["Credit_Mix"].map(lambda s: None if s == "_" else s)
    p["Outstanding_Debt"] = raw["Outstanding_Debt"].map(parse_dirty)
    p["Credit_Utilization_Ratio"] = raw["Credit_Utilization_Ratio"].map(read_num)
    p["Credit_History_Age"] = raw["Credit_History_Age"].map(months)
    p["Payment_of_Min_Amount"] = raw["Payment_of_Min_Amount"].map(lambda s: 1 if s == "Yes" else (0 if s == "No" else np.nan))
    p["Total_EMI_per_month"] = raw["Total_EMI_per_month"].map(read_num)
    p["Amount_invested_monthly"] = raw["Amount_invested_monthly"].map(parse_dirty)
    p["Payment_Behaviour"] = raw["Payment_Behaviour"].map(lambda s: s if s is not None and CODE.match(s) else None)
    p["Monthly_Balance"] = raw["Monthly_Balance"].map(plain)
    for i, name in enumerate(SLOTS, 1):
        p[name] = raw["Type_of_Loan"].map(lambda s, i=i: _slot(items(s), i))
    p["Credit_Score"] = raw["Credit_Score"]
    return p


def _slot(its, i):
    if len(its) < i:
        return None
    v = its[-i]
    return None if v == "No Loan" else v


MASKED = {"Age": (80, False), "Num_Bank_Accounts": (2, True), "Num_Credit_Card": (2, True), "Total_EMI_per_month": (10000, False)}


def clean(raw: pd.DataFrame) -> pd.DataFrame:
    """The cleaned panel with ``_c0``; ``raw`` holds text columns and ``_c0``."""
    raw = raw.sort_values("_c0").reset_index(drop=True)
    p = parse(raw)
    groups = [idx.tolist() for _, idx in p.groupby("Customer_ID", sort=False).groups.items()]
    groups = [sorted(g) for g in groups]
    out = p.astype(object)
    fallback = {c: np.nanmax([mad(p.loc[g, c].tolist()) for g in groups] + [np.nan]) for c in MASKED}
    for g in groups:
        rows = p.loc[g]
        for c, (t, two) in MASKED.items():
            vals = rows[c].tolist()
            z = zscores(vals, fallback[c])
            masked = [np.nan if (not _missing(zz) and ((abs(zz) > t) if two else (zz > t))) else v for v, zz in zip(vals, z)]
            out.loc[g, c] = masked if c == "Total_EMI_per_month" else ffill_bfill(masked)
        for c in ["Occupation", "Credit_Mix", "Num_Credit_Inquiries", *SLOTS]:
            out.loc[g, c] = pd.Series(ffill_bfill(rows[c].tolist()), index=g, dtype=object)
        out.loc[g, "Num_Credit_Inquiries"] = [trunc(v) for v in out.loc[g, "Num_Credit_Inquiries"]]
        # income and salary
        inc, sal = rows["Annual_Income"].tolist(), rows["Monthly_Inhand_Salary"].tolist()
        new_inc = []
        for i_v, s_v in zip(inc, sal):
            if _missing(s_v):
                new_inc.append(np.nan)
            else:
                grp = [iv for iv, sv in zip(inc, sal) if not _missing(sv) and sv == s_v]
                ms = modes(grp)
                new_inc.append(ms[0] if ms else np.nan)
        m = median(new_inc)
        spiked = []
        for v in new_inc:
            if _missing(v) or _missing(m):
                spiked.append(False)
            elif m == 0:
                spiked.append(v > m)
            else:
                spiked.append((v - m) / m > 500)
        new_inc = [np.nan if sp else v for v, sp in zip(new_inc, spiked)]
        new_sal = [np.nan if sp else v for v, sp in zip(sal, spiked)]
        filled_inc = ffill_bfill(new_inc)
        final_sal = [np.nan] * len(g)
        for key in {v for v in filled_inc if not _missing(v)}:
            pos = [k for k, v in enumerate(filled_inc) if not _missing(v) and v == key]
            f = ffill_bfill([new_sal[k] for k in pos])
            for k, v in zip(pos, f):
                final_sal[k] = v
        out.loc[g, "Annual_Income"] = filled_inc
        out.loc[g, "Monthly_Inhand_Salary"] = final_sal
        # mode fills
        dp = rows["Num_of_Delayed_Payment"].tolist()
        ms = modes(dp)
        fill = (ms[0] if len(ms) == 1 else trunc(median(ms))) if ms else np.nan
        out.loc[g, "Num_of_Delayed_Payment"] = [trunc(fill if _missing(v) else v) for v in dp]
        cl = rows["Changed_Credit_Limit"].tolist()
        ms = modes(cl)
        fill = (ms[0] if len(ms) == 1 else float(np.mean(ms))) if ms else np.nan
        out.loc[g, "Changed_Credit_Limit"] = [fill if _missing(v) else v for v in cl]
        mp = rows["Payment_of_Min_Amount"].tolist()
        yes, no = sum(1 for v in mp if v == 1), sum(1 for v in mp if v == 0)
        fill = 1 if yes > no else (0 if no > 0 else np.nan)
        flags = [fill if _missing(v) else v for v in mp]
        out.loc[g, "Payment_of_Min_Amount"] = pd.Series([None if _missing(f) else ("Yes" if f == 1 else "No") for f in flags], index=g, dtype=object)
        # medians
        out.loc[g, "Interest_Rate"] = median(rows["Interest_Rate"].tolist())
        for c in ["Amount_invested_monthly", "Monthly_Balance"]:
            med = median(rows[c].tolist())
            out.loc[g, c] = [med if _missing(v) else v for v in rows[c].tolist()]
        # behaviour
        pb = rows["Payment_Behaviour"].tolist()
        ms = modes(pb)
        out.loc[g, "Payment_Behaviour"] = pd.Series([ms[0]] * len(g) if len(ms) == 1 else ffill_bfill(pb), index=g, dtype=object)
        # history ramp
        h = rows["Credit_History_Age"].tolist()
        valid = [(v, k) for k, v in enumerate(h) if not _missing(v)]
        if valid:
            hv, pk = min(valid)
            out.loc[g, "Credit_History_Age"] = [hv + (k - pk) for k in range(len(g))]
        else:
            out.loc[g, "Credit_History_Age"] = np.nan
    return out
