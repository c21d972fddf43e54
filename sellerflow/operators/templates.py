"""Listing templates: the registry, category title patterns, section documents and template rendering.

Rendering is data-driven: every template body is split into literal text, ``{{ var }}``,
``{{ list | join(sep) }}`` and ``{% for x in list %}...{% endfor %}`` parts with a regular expression,
and each part is evaluated with native array and string functions against the row's variables. Any
number of templates renders in one pass without Python and without collecting the registry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerflow.functions.columns import empty_if_null, money_text, title_case, truthy_text
from sellerflow.functions.ordering import latest_by

CATEGORIES = ["jewelry", "electronics", "home", "health"]
LANGUAGES = ["it", "en", "de", "fr", "es"]
DEFAULT_LANGUAGE = "it"
DEFAULT_VERSION = "1.0.0"

# Title pattern parts and section lists of the category templates.
CATEGORY_SECTIONS = {
    "jewelry": ["description", "features", "care_instructions"],
    "electronics": ["specifications", "features", "warranty"],
    "home": ["description", "features", "dimensions"],
}
# Fields each category template requires, in reporting order.
CATEGORY_REQUIRED = {
    "jewelry": ["title", "material", "style"],
    "electronics": ["title", "brand", "model"],
    "home": ["title", "category"],
}

# Template parts: a whole for-loop, a variable expression, or a run of literal text.
_PART = (r"(?s)\{%-?\s*for\s+\w+\s+in\s+\w+\s*-?%\}.*?\{%-?\s*endfor\s*-?%\}"
         r"|\{\{.*?\}\}"
         r"|(?:(?!\{\{|\{%).)+")
_INNER = r"(?s)\{\{.*?\}\}|(?:(?!\{\{).)+"
_VAR = r"(?s)^\{\{\s*(\w+)\s*\}\}$"
_JOIN = r"(?s)^\{\{\s*(\w+)\s*\|\s*join\(\s*(['\"])(.*?)\2\s*\)\s*\}\}$"
_FOR = r"(?s)^\{%-?\s*for\s+(\w+)\s+in\s+(\w+)\s*-?%\}(.*?)\{%-?\s*endfor\s*-?%\}$"


def registry(templates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(winners, rejected): the latest registration per template id among those with a body, with
    defaults and a validity flag; and the rejected registrations (no body) with their reason."""
    rejected = templates.filter(F.col("body").isNull()).withColumn("reason", F.lit("missing template body"))
    ok = templates.filter(F.col("body").isNotNull())
    win = latest_by(ok, ["template_id"], ["registered_at", "category", "language", "version", "body"],
                    ["category", "language", "version", "body", "registered_at"])
    lang = F.coalesce(F.col("language"), F.lit(DEFAULT_LANGUAGE))
    ver = F.coalesce(F.col("version"), F.lit(DEFAULT_VERSION))
    valid = (F.length("template_id").between(1, 100) & F.col("category").isin(*CATEGORIES) & lang.isin(*LANGUAGES)
             & ver.rlike(r"^\d+\.\d+\.\d+\z"))
    winners = win.select("template_id", "category", lang.alias("language"), ver.alias("version"), "body",
                         "registered_at", F.coalesce(valid, F.lit(False)).alias("is_valid"))
    return winners, rejected


def templates_by_category(templates: DataFrame) -> DataFrame:
    """Distinct template ids per known category in order of first registration; every category appears."""
    ok = templates.filter(F.col("body").isNotNull() & F.col("category").isin(*CATEGORIES))
    first = ok.groupBy("category", "template_id").agg(F.min("registered_at").alias("first_at"))
    lists = first.groupBy("category").agg(
        F.sort_array(F.collect_list(F.struct("first_at", "template_id"))).alias("_l"))
    cats = ok.sparkSession.createDataFrame([(c,) for c in CATEGORIES], "category string")
    joined = cats.join(lists, "category", "left")
    return joined.select("category", F.coalesce(F.transform("_l", lambda s: s["template_id"]),
                                                F.array().cast("array<string>")).alias("template_ids"))


def category_title(category_key: Column, name: Column, material: Column, style: Column, brand: Column,
                   model: Column, category: Column) -> Column:
    """Filled title pattern of a category (NULL for categories without a pattern)."""
    e = empty_if_null
    return (F.when(category_key == "jewelry", F.concat(e(name), F.lit(" - "), e(material), F.lit(" "), e(style)))
            .when(category_key == "electronics", F.concat(e(brand), F.lit(" "), e(name), F.lit(" - "), e(model)))
            .when(category_key == "home", F.concat(e(name), F.lit(" - "), e(category))))


def category_sections(category_key: Column) -> Column:
    out = F.lit(None).cast("array<string>")
    for cat in reversed(list(CATEGORY_SECTIONS)):
        out = F.when(category_key == cat, F.array(*[F.lit(s) for s in CATEGORY_SECTIONS[cat]])).otherwise(out)
    return out


def category_titles(products: DataFrame) -> DataFrame:
    key = F.lower(F.col("category"))
    return products.select(
        "id",
        category_title(key, F.col("title"), F.col("material"), F.col("style"), F.col("brand"), F.col("model"),
                       F.col("category")).alias("category_title"),
        category_sections(key).alias("sections"))


def validate_category_fields(products: DataFrame) -> DataFrame:
    """Check the fields each category template requires (truthy: not NULL and not empty)."""
    key = F.lower(F.col("category"))
    supported = F.coalesce(key.isin(*CATEGORY_REQUIRED), F.lit(False))
    missing = F.array().cast("array<string>")
    for cat in reversed(list(CATEGORY_REQUIRED)):
        checks = F.array_compact(F.array(*[F.when(~truthy_text(F.col(f)), F.lit(f)) for f in CATEGORY_REQUIRED[cat]]))
        missing = F.when(key == cat, checks).otherwise(missing)
    return products.select(
        "id", key.alias("category_key"),
        (supported & (F.size(missing) == 0)).alias("is_valid"),
        missing.alias("missing"),
        F.when(~supported, F.lit("unsupported category")).alias("error"))


def template_data_errors(name: Column, features: Column, benefits: Column, price: Column, category: Column) -> Column:
    """Failed render-data rules in order: name length, feature count, feature length, benefit length,
    price range, category missing."""
    bens = F.coalesce(benefits, F.array().cast("array<string>"))
    checks = [
        F.when(~F.coalesce(F.length(name).between(3, 200), F.lit(False)), F.lit("name length")),
        F.when(~F.coalesce(F.size(features).between(1, 10) & features.isNotNull(), F.lit(False)),
               F.lit("feature count")),
        F.when(F.coalesce(F.exists(features, lambda f: F.length(f) > 500), F.lit(False)), F.lit("feature length")),
        F.when(F.coalesce(F.exists(bens, lambda b: F.length(b) > 500), F.lit(False)), F.lit("benefit length")),
        F.when(~F.coalesce((price > 0) & (price <= 10000), F.lit(False)), F.lit("price range")),
        F.when(category.isNull(), F.lit("category missing")),
    ]
    return F.array_compact(F.array(*checks))


def validate_template_data(products: DataFrame) -> DataFrame:
    errs = template_data_errors(F.col("title"), F.col("features"), F.col("benefits"), F.col("suggested_price"),
                                F.col("category"))
    return products.select("id", errs.alias("errors")).select("id", (F.size("errors") == 0).alias("is_valid"),
                                                                "errors")


def parse_template(body: Column) -> Column:
    """A template body as an array of parts, parsed once per template rather than once per rendered row.

    Each part is (kind, text, name, sep, loop_var, inner): ``text`` is literal text, ``var`` a
    ``{{ name }}``, ``join`` a ``{{ name | join(sep) }}``, ``for`` a ``{% for loop_var in name %}``
    block whose body is ``inner`` (literal text and ``{{ var }}`` pieces), ``skip`` any other tag.
    """

    def inner_piece(q: Column) -> Column:
        return F.struct(
            F.when(q.rlike(_VAR), F.lit("var")).when(q.startswith("{{"), F.lit("skip")).otherwise(F.lit("text"))
            .alias("kind"),
            q.alias("text"),
            F.regexp_extract(q, _VAR, 1).alias("name"))

    def part(p: Column) -> Column:
        kind = (F.when(p.rlike(_FOR), F.lit("for")).when(p.rlike(_JOIN), F.lit("join"))
                .when(p.rlike(_VAR), F.lit("var"))
                .when(p.startswith("{{") | p.startswith("{%"), F.lit("skip")).otherwise(F.lit("text")))
        name = (F.when(p.rlike(_FOR), F.regexp_extract(p, _FOR, 2)).when(p.rlike(_JOIN), F.regexp_extract(p, _JOIN, 1))
                .otherwise(F.regexp_extract(p, _VAR, 1)))
        return F.struct(
            kind.alias("kind"), p.alias("text"), name.alias("name"),
            F.regexp_extract(p, _JOIN, 3).alias("sep"),
            F.regexp_extract(p, _FOR, 1).alias("loop_var"),
            F.transform(F.regexp_extract_all(F.regexp_extract(p, _FOR, 3), F.lit(_INNER), 0), inner_piece)
            .alias("inner"))

    return F.transform(F.regexp_extract_all(body, F.lit(_PART), 0), part)


def render_parsed(parts: Column, scalars: Column, lists: Column) -> Column:
    """Render parsed template parts against a map of scalar variables and a map of list variables."""

    def list_of(name: Column) -> Column:
        return F.coalesce(F.try_element_at(lists, name), F.array().cast("array<string>"))

    def one(p: Column) -> Column:
        def loop_item(x: Column) -> Column:
            return F.array_join(F.transform(p["inner"], lambda q: F.when(q["kind"] == "var", F.when(
                q["name"] == p["loop_var"], x).otherwise(F.coalesce(F.try_element_at(scalars, q["name"]), F.lit(""))))
                .when(q["kind"] == "skip", F.lit("")).otherwise(q["text"])), "")

        return (F.when(p["kind"] == "text", p["text"])
                .when(p["kind"] == "var", F.coalesce(F.try_element_at(scalars, p["name"]),
                                                      F.array_join(F.try_element_at(lists, p["name"]), ", "), F.lit("")))
                .when(p["kind"] == "join", F.call_function("array_join", list_of(p["name"]), p["sep"]))
                .when(p["kind"] == "for", F.array_join(F.transform(list_of(p["name"]), loop_item), ""))
                .otherwise(F.lit("")))

    return F.array_join(F.transform(parts, one), "")


def _variables(product_name: Column, features: Column, benefits: Column, price: Column, category: Column,
               brand: Column) -> tuple[Column, Column]:
    scalars = F.create_map(
        F.lit("product_name"), empty_if_null(product_name), F.lit("price"), empty_if_null(money_text(price)),
        F.lit("category"), empty_if_null(category), F.lit("brand"), empty_if_null(brand))
    lists = F.create_map(F.lit("features"), F.coalesce(features, F.array().cast("array<string>")),
                         F.lit("benefits"), F.coalesce(benefits, F.array().cast("array<string>")))
    return scalars, lists


def render(body: Column, product_name: Column, features: Column, benefits: Column, price: Column, category: Column,
           brand: Column) -> Column:
    """Render one template body with the listing variables (parses the body in place)."""
    scalars, lists = _variables(product_name, features, benefits, price, category, brand)
    return render_parsed(parse_template(body), scalars, lists)


def render_listings(products: DataFrame, winners: DataFrame) -> DataFrame:
    """Render each product through the template registered for its category and language.

    The template is the latest valid registration for the product's lower-cased category and language
    (default Italian); its category is the template's. Products without a template, or whose data fails
    validation, carry an error instead of text.
    """
    valid = winners.filter(F.col("is_valid"))
    per_key = latest_by(valid, ["category", "language"], ["registered_at", "template_id"], ["template_id", "body"])
    # Templates are parsed once here, on the small template side; rows then only look values up.
    tpl = per_key.select(F.col("category").alias("t_category"), F.col("language").alias("t_language"),
                         "template_id", parse_template(F.col("body")).alias("parts"))
    prod = products.select("id", "title", "features", "benefits", "suggested_price", "brand", "category",
                           F.lower(F.col("category")).alias("_cat"),
                           F.coalesce(F.col("language"), F.lit(DEFAULT_LANGUAGE)).alias("_lang"))
    j = prod.join(tpl, (F.col("_cat") == F.col("t_category")) & (F.col("_lang") == F.col("t_language")), "left")
    errs = template_data_errors(F.col("title"), F.col("features"), F.col("benefits"), F.col("suggested_price"),
                                F.col("category"))
    error = (F.when(F.col("template_id").isNull(), F.lit("template not found"))
             .when(F.size(errs) > 0, F.concat(F.lit("invalid data: "), F.array_join(errs, ", "))))
    scalars, lists = _variables(F.col("title"), F.col("features"), F.col("benefits"), F.col("suggested_price"),
                                F.col("t_category"), F.col("brand"))
    text = render_parsed(F.col("parts"), scalars, lists)
    return j.select("id", "template_id", F.when(error.isNull(), text).alias("rendered"), error.alias("error"))


def assemble_sections(titles: DataFrame, sections: DataFrame, key: str = "doc_id") -> DataFrame:
    """Join a title and named sections into one document per key.

    ``sections`` holds (key, pos, name, content). A repeated name keeps its first position and its last
    content. The document is the title, then per section a blank line, ``## `` with the title-cased name,
    and the content on the next line.
    """
    per_name = sections.groupBy(key, "name").agg(F.min("pos").alias("pos"),
                                                 F.max_by("content", "pos").alias("content"))
    rendered = per_name.select(key, "pos", F.concat(F.lit("\n\n## "), title_case(F.col("name")), F.lit("\n"),
                                                     empty_if_null(F.col("content"))).alias("_text"))
    docs = rendered.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("pos", "_text"))).alias("_parts"))
    j = titles.join(docs, key, "left")
    body = F.coalesce(F.array_join(F.transform("_parts", lambda s: s["_text"]), ""), F.lit(""))
    return j.select(key, F.concat(empty_if_null(F.col("title")), body).alias("document"))
