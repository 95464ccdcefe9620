"""Straightforward single-process versions of a few jobs, used only as test oracles."""

from __future__ import annotations

HEADER = ("order_id,order_date,status,customer_email,customer_name,country,city,sku,product_name,"
          "category,quantity,unit_price")


def split_record(rec: str):
    """Fields of a record per the delivered-file rules, or a quarantine reason."""
    fields, i, n = [], 0, len(rec)
    while True:
        if i < n and rec[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None, "bad quoting"
                if rec[j] == '"':
                    if j + 1 < n and rec[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(rec[j])
                j += 1
            fields.append("".join(buf))
            j += 1
            if j == n:
                break
            if rec[j] != ",":
                return None, "bad quoting"
            i = j + 1
            if i == n:
                fields.append("")
                break
        else:
            j = rec.find(",", i)
            token = rec[i:] if j < 0 else rec[i:j]
            fields.append(None if token == "\\N" else token)
            if j < 0:
                break
            i = j + 1
            if i == n:
                fields.append("")
                break
    if len(fields) != 12:
        return None, "wrong number of fields"
    return fields, None


def parse_files(lines):
    """lines: iterable of (file_name, line_no, line). Returns (raw rows, quarantine rows)."""
    by_file = {}
    for f, no, line in lines:
        by_file.setdefault(f, []).append((no, line))
    raw, quarantine = [], []
    for f in sorted(by_file):
        data = []
        for no, line in sorted(by_file[f]):
            text = line[:-1] if line.endswith("\r") else line
            if no == 1 and text.startswith("\ufeff"):
                text = text[1:]
            if text == "" or text == HEADER:
                continue
            data.append((no, text))
        k = 0
        while k < len(data):
            no, text = data[k]
            if text.count('"') % 2 == 1 and k + 1 < len(data) and (text.count('"') + data[k + 1][1].count('"')) % 2 == 0:
                text = text + "\n" + data[k + 1][1]
                k += 1
            fields, reason = split_record(text)
            if reason is None:
                raw.append((f, no, fields))
            else:
                quarantine.append((f, no, text, reason))
            k += 1
    rows = [(i + 1, *fields) for i, (_, _, fields) in enumerate(raw)]
    return rows, quarantine
