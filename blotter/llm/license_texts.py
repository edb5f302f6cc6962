"""The wording of published license texts and notices, with markup: ``[...]`` is optional and
``{n}`` stands for one to n words of any kind. Each begins with two mandatory words."""

from __future__ import annotations

_AS_IS = """the software is provided as is without warranty of any kind express or implied including but not limited to the
warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors [or copyright
holders] be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out
of or in connection with the software or the use or other dealings in the software"""

MIT = f"""permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation
files [the software] to deal in the software without restriction including without limitation the rights to use copy modify merge
publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so
subject to the following conditions the above copyright notice and this permission notice [including the next paragraph] shall be
included in all copies or substantial portions of the software {_AS_IS}"""

ISC = """permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted
provided that the above copyright notice and this permission notice appear in all copies the software is provided as is and {8}
disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness in no event
shall {8} be liable for any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use
data or profits whether in an action of contract negligence or other tortious action arising out of or in connection with the use
or performance of this software"""

#: With two clauses or, with the one on names, three.
BSD = """redistribution and use in source and binary forms with or without modification are permitted provided that the following
conditions are met [1] redistributions of source code must retain the above copyright notice this list of conditions and the
following disclaimer [2] redistributions in binary form must reproduce the above copyright notice this list of conditions and the
following disclaimer in the documentation and or other materials provided with the distribution [[3] neither the name of {12} nor
the names of [its] [other] contributors may be used to endorse or promote products derived from this software without specific
prior written permission] this software is provided by {12} as is and any express or implied warranties including but not limited to
the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {12} be liable for
any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute
goods or services loss of use data or profits or business interruption however caused and on any theory of liability whether in
contract strict liability or tort including negligence or otherwise arising in any way out of the use of this software even if
advised of the possibility of such damage"""

UNLICENSE = f"""free and unencumbered software released into the public domain anyone is free to copy modify publish use compile sell
or distribute this software either in source code form or as a compiled binary for any purpose commercial or non commercial and by
any means in jurisdictions that recognize copyright laws the author or authors of this software dedicate any and all copyright
interest in the software to the public domain we make this dedication for the benefit of the public at large and to the detriment
of our heirs and successors we intend this dedication to be an overt act of relinquishment in perpetuity of all present and future
rights to this software under copyright law {_AS_IS}"""

CC0 = "extent possible under law {12} has waived all copyright and related or neighboring rights to {20}"

MOZILLA = """source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed
with this file you can obtain one at [http] [https] mozilla org mpl 2 0"""


def under(name: str) -> tuple[str, ...]:
    """The short notices that put a work under a license of this name."""
    return tuple(f"{verb} under the [terms of the] {name}" for verb in ("licensed", "released", "distributed", "available"))


def gnu(kind: str, version: str, header: str) -> tuple[str, ...]:
    """The notices of a license of the GNU family, and the heading of its text."""
    name = f"gnu {kind} general public license".replace("  ", " ")
    return (*under(f"{name} [as published by the free software foundation] [either] version {version}"),
            *under(f"{name} v{version}"), *(under(f"general public license [either] version {version}") if not kind else ()),
            f"licensed under version {version} of the {name}", f"{name} version {version} {header}",
            f"free software you can redistribute it and or modify it under the terms of the {name} as published by the free software "
            f"foundation [inc] either version {version} of the license or at your option any later version")


def creative_commons(short: str, name: str) -> dict[str, tuple[str, ...]]:
    """The notices of a Creative Commons license, by label, for versions 3.0 and 4.0."""
    return {f"cc-{short.replace(' ', '-')}-{version}.0": (
        f"licensed under [a] [the] [creative commons] [attribution] cc {short} {version} 0",
        f"licensed under [a] [the] [creative commons] {name} {version} 0 [international] [unported] [license]",
        f"creative commons {name} {version} 0 [international] [unported] [public] license") for version in (3, 4)}
