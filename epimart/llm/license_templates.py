"""Default text templates for the license scanner, keyed by SPDX identifier."""

# Names used for each license in notices such as "released under ...".
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "MPL-2.0": [
        "the Mozilla Public License 2.0",
        "the Mozilla Public License, version 2.0",
    ],
    "CC0-1.0": ["CC0 1.0"],
    "Unlicense": ["the Unlicense"],
}

# GNU license families, mapped to the distinguishing part of their title and their versions.
_GNU_LICENSES = {
    "GPL": ("General Public", ["2", "3"]),
    "LGPL": ("Lesser General Public", ["2.1", "3"]),
    "AGPL": ("Affero General Public", ["3"]),
}

# Creative Commons license conditions, and the combinations and versions in use.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_VERSIONS = ["3.0", "4.0"]

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

# Key passages of licenses that are usually quoted rather than referenced by name.
_LICENSE_PASSAGES = {
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"""{_BSD_GRANT} Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def default_templates() -> list[tuple[str, str]]:
    """Return (license id, template text) pairs for license passages, notices and SPDX tags."""
    names = dict(_LICENSE_NAMES)
    templates = list(_LICENSE_PASSAGES.items())
    for family, (title, versions) in _GNU_LICENSES.items():
        for version in versions:
            license_id = f"{family}-{float(version)}"
            names[license_id] = [
                f"the GNU {title} License, version {version}",
                f"the GNU {title} License v{version}",
                f"the {family}v{version}",
            ]
            header = f"""under the terms of the GNU {title} License as published by the Free
                Software Foundation, either version {version} of the License"""
            templates.append((license_id, header))
    for variant in _CC_VARIANTS:
        title = "-".join(_CC_CONDITIONS[condition] for condition in variant.split("-"))
        for version in _CC_VERSIONS:
            full_name = f"a Creative Commons {title} {version}"
            names[f"CC-{variant}-{version}"] = [f"CC {variant} {version}", full_name]
    for license_id, aliases in names.items():
        templates.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        templates += [(license_id, f"under {name}") for name in aliases]
    return templates
