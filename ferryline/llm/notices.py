"""Wordings of common licences, as published: whole short licences, notices that files carry, and names."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Notice:
    """Wording of a licence; ``key`` must stand in it word for word, and ``share`` of all its words in their places."""

    label: str
    text: str
    key: str
    share: float = 0.8


def phrase(label: str, text: str) -> Notice:
    """A notice that has to stand there whole."""
    return Notice(label, text, text, 1.0)


# Short marks of a licence.
PHRASES = [
    phrase("cc-by", "cc by"),
    phrase("gpl", "general public license"),
    phrase("reserved", "all rights reserved"),
]

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""

ZLIB = """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions"""

UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""

GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation"""

MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at"""

NOTICES = [
    Notice("mit", MIT, "permission is hereby granted"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted"),
    Notice("isc", ISC, "permission to use copy modify"),
    Notice("bsd", BSD, "source and binary forms"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Notice("zlib", ZLIB, "permission is granted to anyone"),
    Notice("unlicense", UNLICENSE, "free and unencumbered software"),
    Notice("apache", APACHE, "apache license"),
    Notice("gpl", GPL, "free software"),
    Notice("mpl", MPL, "mozilla public license"),
    phrase("mit", "mit license"),
    phrase("isc", "isc license"),
    phrase("bsd", "bsd license"),
    phrase("zlib", "zlib license"),
    phrase("apache", "apache license"),
    phrase("mpl", "mozilla public license"),
]
