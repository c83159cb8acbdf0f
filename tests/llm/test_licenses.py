"""Licences in their published wording, and phrases against a plain search."""

from __future__ import annotations

import re

from feedhouse.llm import jobs
from feedhouse.llm.license_scan import WORD

# Openings and file headers as they are published, by the labels they must get.
PUBLISHED = {
    "mit": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software',
    "bsl-1.0": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "gnu-gpl,gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "gfdl": "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version 1.2",
}
PHRASES = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}


def phrases(text):
    """Word count, places, first and last place, and labels, by looking at every word."""
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for i in range(len(words)) for label, phrase in PHRASES.items() if words[i : i + len(phrase)] == phrase]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found}))


def test_published_licences_and_phrases(spark, scratch):
    texts = [f"{'Some words first. ' * n}{text} And more follow." for n, text in enumerate(PUBLISHED.values())]
    others = [None, "", "cc by cc by cc", "CC-BY, all rights reserved; all rights\nreserved", "general public general public license", "the terms of the licence of the software in the file"]
    rows = list(enumerate(texts + others))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in jobs.scan_document_licenses(spark, scratch).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == phrases(text)
        assert 0 <= r.score <= 1
        assert r.labels == (list(PUBLISHED)[i] if i < len(PUBLISHED) else r.base_labels)
