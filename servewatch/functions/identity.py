"""Endpoint names and IDs. An endpoint is a specific model version deployed in a serving function."""


def versioned_model(model: str, version: str) -> str:
    """Return ``<model>_<version>``, or just the model if the version is null or empty."""
    return f"IF({version} != '', concat({model}, '_', {version}), {model})"


def endpoint_id(function_uri: str, model_with_version: str) -> str:
    """Return the hex SHA-256 of ``<function_uri>|<versioned model>`` as a stable ID, or null if either part is null."""
    return f"sha2(concat({function_uri}, '|', {model_with_version}), 256)"


def project_name(function_uri: str) -> str:
    """Extract the part of ``project/function:tag`` before the first slash, or an empty string if there is no slash."""
    return f"left({function_uri}, instr({function_uri}, '/') - 1)"


def function_name(function_uri: str) -> str:
    """Extract the function name from ``project/function:tag`` by stripping the project and tag."""
    return rf"regexp_replace({_strip_project(function_uri)}, r':[^:]*\z', '')"


def function_tag(function_uri: str) -> str:
    """Extract the tag after the last colon following the project, or an empty string if there is none."""
    return rf"regexp_extract({_strip_project(function_uri)}, r':([^:]*)\z', 1)"


def endpoint_key(function_uri: str, model: str) -> str:
    """Build the human-readable key ``<project>_<function>_<model>_<tag>``, including empty parts."""
    parts = [
        project_name(function_uri),
        function_name(function_uri),
        model,
        function_tag(function_uri),
    ]
    return f"concat_ws('_', {', '.join(parts)})"


def _strip_project(function_uri: str) -> str:
    return f"substr({function_uri}, instr({function_uri}, '/') + 1)"
