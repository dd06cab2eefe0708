"""Column functions (``Column -> Column``) used by the table operators."""
