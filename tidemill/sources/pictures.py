"""Image annotation with Pillow. Using it requires Pillow to be installed on the executors."""

from __future__ import annotations

import io
from collections.abc import Callable, Sequence

# RGB colours of the bounding box and caption, and the width of the box outline.
BOX_COLOUR = (0, 0, 255)
CAPTION_COLOUR = (0, 155, 255)
LINE_WIDTH = 2


def load_pillow_annotator() -> Callable[[Sequence[dict]], list[bytes | None]]:
    """Load an annotator that draws boxes and captions, returning a JPEG per image or ``None`` if decoding fails."""
    from PIL import Image, ImageDraw

    def annotate_image(content: bytes, marks: Sequence[dict]) -> bytes | None:
        try:
            image = Image.open(io.BytesIO(content)).convert("RGB")
        except (OSError, ValueError, SyntaxError, Image.DecompressionBombError):
            return None
        draw, buffer = ImageDraw.Draw(image), io.BytesIO()
        for box in marks:
            draw.rectangle(
                [box[coord] for coord in ("x1", "y1", "x2", "y2")],
                outline=BOX_COLOUR,
                width=LINE_WIDTH,
            )
            draw.text(
                (box["anchor_x"], box["anchor_y"]),
                box["caption"],
                fill=CAPTION_COLOUR,
                anchor="ls",
            )
        image.save(buffer, "JPEG")
        return buffer.getvalue()

    return lambda records: [annotate_image(**record) for record in records]
