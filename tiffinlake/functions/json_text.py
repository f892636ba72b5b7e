"""Parsing for JSON that may be malformed or have an unknown schema."""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat,
    get,
    lit,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def parse_json_object(text: Column) -> Column:
    """Parse the text as a variant, or return null unless it is exactly one valid JSON object.

    Spark stops parsing after the first value and would accept `{} junk`. To detect trailing content, the text is
    wrapped in an array with its checksum, and is accepted only if that checksum is parsed as the second element.
    Spark's parser treats documents nested about 1,000 or more levels deep as invalid.
    """
    checksum = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(","), checksum, lit("]")))
    # Filtering a single-element array lets us both check and return the value without parsing it twice.
    validated = F.filter(
        array(wrapped),
        lambda parsed: try_variant_get(parsed, "$[1]", "string") == checksum,
    )
    return when(
        text.rlike(r"^\s*\{"), try_variant_get(get(validated, 0), "$[0]", "variant")
    )


def scalar_text(value: Column) -> Column:
    """Return the unescaped text of a JSON string or number, or null for any other type."""
    sql_type = substring_index(schema_of_variant(value), "(", 1)
    return when(
        sql_type.isin("STRING", "BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("string")
    )


def extract_json_fields(text: Column) -> Column:
    """Return the distinct (`json_path`, `json_type`) pairs in a JSON object, or null for any other text.

    Built-in functions can only traverse a document of unknown depth through interpreted lambdas, which
    benchmarked over three times slower than this Arrow UDF.
    """
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        float: "number",
        bool: "boolean",
        type(None): "null",
    }
    field_type = pa.struct({"json_path": pa.string(), "json_type": pa.string()})

    # These helpers are nested so they are serialized with the UDF and executors don't need the library installed.
    def reject_token(token: str) -> None:
        raise ValueError(f"{token} cannot stand there in JSON.")

    def walk_parsed(document: str) -> set[tuple[str, type]]:
        nodes = [
            ("$", json.loads(document, parse_int=float, parse_constant=reject_token))
        ]
        for path, value in nodes:
            if isinstance(value, dict):
                nodes += [(f"{path}.{key}", member) for key, member in value.items()]
            elif isinstance(value, list):
                nodes += [(f"{path}[]", element) for element in value]
        return {(path, type(value)) for path, value in nodes}

    def walk_tokens(document: str) -> set[tuple[str, type]]:
        """Non-recursive fallback for `walk_parsed`, for documents that exceed the parser's recursion limit."""
        decoder = json.JSONDecoder(parse_int=float, parse_constant=reject_token)
        container_types = {"{": dict, "[": list}
        tokens = iter(re.findall(r'"(?:[^"\\]++|\\.)*+"|[\w.+-]+|[^ \t\n\r]', document))
        fields = set()
        stack = []
        path = "$"
        token = next(tokens)
        while True:
            value_type = container_types.get(token) or type(decoder.decode(token))
            fields.add((path, value_type))
            if is_first := token in container_types:
                stack.append((path, "}" if value_type is dict else "]"))
            token = next(tokens, "")
            while stack and token == stack[-1][1]:
                stack.pop()
                is_first, token = False, next(tokens, "")
            if not stack:
                return reject_token(token) if token else fields
            if not is_first:
                token = next(tokens, "") if token == "," else reject_token(token)
            parent, closing_token = stack[-1]
            path = f"{parent}[]"
            if closing_token == "}":
                is_key = token.startswith('"') and next(tokens, "") == ":"
                path = f"{parent}.{decoder.decode(token) if is_key else reject_token(token)}"
                token = next(tokens, "")

    def extract_fields(document: str | None) -> list[tuple[bytes, str]] | None:
        try:
            try:
                fields = walk_parsed(document or "")
            except RecursionError:
                fields = walk_tokens(document)
        except ValueError:
            return None
        if ("$", dict) not in fields:
            return None
        return list(
            {
                (path.encode(errors="replace"), type_names[value_type])
                for path, value_type in fields
            }
        )

    @arrow_udf("array<struct<json_path: string, json_type: string>>")
    def extract_fields_udf(documents: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_fields, documents.to_pylist()), pa.list_(field_type)
        )

    return extract_fields_udf(text)
