"""DataFrame -> DataFrame operators: nesting, mapping, rules, entities, quality."""
