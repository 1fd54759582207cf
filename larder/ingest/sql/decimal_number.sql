-- What counts as a number in a file or page.
SELECT ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *' AS decimal_pattern
