"""SQL expression builders shared by the operators. All expressions are evaluated in the JVM."""
