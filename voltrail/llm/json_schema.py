"""JSON Schema validation in Spark SQL.

The keywords `type`, `enum`, `minimum`, `maximum`, `required`, `properties`, `additionalProperties` and `items`
are validated at any nesting depth. Other keywords are ignored.
"""

_FIELDS = "coalesce(try_cast(node.value AS map<string, variant>), map())"
_ELEMENTS = "coalesce(try_cast(node.value AS array<variant>), array())"
_NUMBER = "IF(node.kind = 'number', try_cast(node.value AS double), NULL)"
# Maps the first character of a serialized JSON value to its type. Any other character indicates a number.
_KINDS = """map('{', 'object', '[', 'array', '"', 'string', 'n', 'null', 't', 'boolean', 'f', 'boolean')"""


def parse_schema(schema_json: str) -> str:
    """Build SQL that parses `schema_json` for `find_violations` into its root `rule` and a `depth` upper bound."""
    return f"named_struct('rule', try_parse_json({schema_json}), 'depth', coalesce(regexp_count({schema_json}, '[{{]'), 0))"


def find_violations(value: str, schema: str) -> str:
    """Build SQL that returns an array of schema violations, such as `$.days: type`, for the variant `value`.

    `schema` comes from `parse_schema`. The value is traversed breadth-first, using a list of pending nodes. A null
    or malformed schema accepts any value.
    """
    return f"""aggregate(
        sequence(0, coalesce({schema}.depth, 0)),
        named_struct('open', array({_node("'$'", value, f"{schema}.rule")}), 'found', {_NO_VIOLATIONS}),
        (walk, level) -> IF(size(walk.open) = 0, walk, named_struct(
            'open', filter(flatten(transform(walk.open, node -> {_CHILDREN})), child -> child.rule IS NOT NULL),
            'found', concat(walk.found, flatten(transform(walk.open, node -> {_NODE_VIOLATIONS}))))),
        walk -> walk.found)"""


def _get_keyword(name: str, as_type: str = "variant") -> str:
    return f"try_variant_get(node.rule, '$.{name}', '{as_type}')"


def _node(path: str, value: str, subschema: str) -> str:
    json_type = (
        f"coalesce(try_element_at({_KINDS}, left(to_json({value}), 1)), 'number')"
    )
    return f"named_struct('path', {path}, 'value', {value}, 'kind', {json_type}, 'rule', {subschema})"


_PROPERTIES = _get_keyword("properties", "map<string, variant>")
_FIELD_RULE = (
    f"coalesce({_PROPERTIES}[field.key], {_get_keyword('additionalProperties')})"
)
_CHILDREN = f"""concat(
    transform(map_entries({_FIELDS}), field -> {_node("node.path || '.' || field.key", "field.value", _FIELD_RULE)}),
    transform({_ELEMENTS}, (element, n) -> {_node("node.path || '[' || n || ']'", "element", _get_keyword("items"))}))"""

_TYPES = f"coalesce({_get_keyword('type', 'array<string>')}, array({_get_keyword('type', 'string')}))"
# If the schema omits a keyword, its condition evaluates to null and no violation is reported.
_VIOLATION_CONDITIONS = {
    "unexpected": "try_cast(node.rule AS boolean) <=> false AND to_json(node.rule) = 'false'",
    "type": f"NOT arrays_overlap({_TYPES}, array(node.kind, IF({_NUMBER} % 1 = 0, 'integer', node.kind)))",
    "enum": f"NOT exists({_get_keyword('enum', 'array<variant>')}, choice -> to_json(choice) = to_json(node.value))",
    "minimum": f"{_NUMBER} < {_get_keyword('minimum', 'double')}",
    "maximum": f"{_NUMBER} > {_get_keyword('maximum', 'double')}",
}
_NO_VIOLATIONS = "CAST(array() AS array<string>)"
_KEYWORD_VIOLATIONS = ", ".join(
    f"IF({condition}, node.path || ': {name}', NULL)"
    for name, condition in _VIOLATION_CONDITIONS.items()
)
_MISSING_FIELDS = f"array_except(coalesce({_get_keyword('required', 'array<string>')}, array()), map_keys({_FIELDS}))"
_NODE_VIOLATIONS = f"""concat(
    array_compact(array({_KEYWORD_VIOLATIONS})),
    IF(node.kind = 'object', transform({_MISSING_FIELDS}, key -> node.path || '.' || key || ': required'), array()))"""
