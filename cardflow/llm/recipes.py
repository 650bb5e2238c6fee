"""The standard training mixture: source-to-domain mapping and target weights."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from cardflow.llm.mixing import Recipe, mix_documents, word_count

# Curated sources by domain. All other sources, including null, default to the web domain.
CURATED_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "science": ("src8", "src9"),
}
DEFAULT_DOMAIN = "web"

TRAINING_RECIPE = Recipe(
    weights={
        "domain": {"web": 40, "books": 25, "news": 15, "science": 20},
        "lang": {"en": 55, "de": 15, "fr": 15, "es": 15},
    },
    corpus_share=0.75,
    max_epochs=2,
    seed=1,
)


def build_training_mixture(
    docs: DataFrame, recipe: Recipe = TRAINING_RECIPE
) -> DataFrame:
    """Add `domain` and `n_tokens` (the word count), then mix documents according to `recipe`."""
    domain = lit(DEFAULT_DOMAIN)
    for name, sources in CURATED_SOURCES.items():
        domain = when(col("source").isin(*sources), name).otherwise(domain)
    return mix_documents(
        docs.withColumns({"domain": domain, "n_tokens": word_count(col("text"))}),
        recipe,
    )
